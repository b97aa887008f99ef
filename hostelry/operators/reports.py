"""Reports, lookups and booking analytics.

Facts (stays, requests) are aggregated to the grain of a small dimension before they are
joined to it, so the join touches thousands of rows instead of the whole fact, and the
map-side partial aggregate absorbs hot keys such as suite 1001 or service 2."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.functions import as_of_literal, at_midnight, full_name, missing
from hostelry.functions.components import connected_components
from hostelry.functions.matching import like_matches
from hostelry.schema import MONEY, Tables

DEFAULT_AS_OF = "2024-06-15 12:00:00"


def _nights(r: DataFrame) -> Column:
    return F.datediff(r["departure"], r["arrival"])


def reservations_per_suite(t: Tables) -> DataFrame:
    """Stays per booked room with its category's capacity; rooms never booked are absent."""
    per_suite = t.reservation.groupBy("suite_number").agg(
        F.count("client_passport").alias("reservation_quantity")
    )
    s, y = t.suite, t.suite_type
    joined = per_suite.join(s, "suite_number", "inner").join(y, s["suite_type_id"] == y["id"], "inner")
    return joined.groupBy(per_suite["suite_number"], y["capacity"]).agg(
        F.sum("reservation_quantity").cast("bigint").alias("reservation_quantity")
    )


def _outcome(n: Column) -> Column:
    return F.when(n == 1, "ok").when(F.coalesce(n, F.lit(0)) == 0, "not_found").otherwise("ambiguous")


def count_suites_of_type(t: Tables, patterns: list[str]) -> DataFrame:
    """For each category name pattern: rooms of the one matching category out of all rooms."""
    spark = t.suite.sparkSession
    probes = spark.createDataFrame([(p,) for p in dict.fromkeys(patterns)], "pattern string")
    y = t.suite_type.select("id", "name")
    found = (
        like_matches(probes, "pattern", y, "name")
        .groupBy("pattern")
        .agg(F.count("id").alias("n_types"), F.min("id").alias("type_id"))
    )
    matches = probes.join(found, "pattern", "left").na.fill(0, ["n_types"])
    per_type = t.suite.groupBy("suite_type_id").agg(F.count(F.lit(1)).alias("rooms"))
    total = t.suite.agg(F.count(F.lit(1)).alias("all_rooms")).withColumn("_one", F.lit(1))
    out = (
        matches.join(per_type, matches["type_id"] == per_type["suite_type_id"], "left")
        .withColumn("_one", F.lit(1))
        .join(total, "_one", "inner")
    )
    ok = F.col("n_types") == 1
    matching = F.when(ok, F.coalesce(F.col("rooms"), F.lit(0))).cast("bigint")
    all_rooms = F.when(ok, F.col("all_rooms")).cast("bigint")
    message = (
        F.when(
            ok,
            F.concat(
                F.lit("There are "),
                matching.cast("string"),
                F.lit(" rooms type "),
                F.col("pattern"),
                F.lit(" of all "),
                all_rooms.cast("string"),
                F.lit(" rooms."),
            ),
        )
        .when(F.col("n_types") == 0, F.concat(F.lit("No rooms type "), F.col("pattern"), F.lit(" in this hotel.")))
    )
    return out.select(
        "pattern",
        matching.alias("matching_rooms"),
        all_rooms.alias("all_rooms"),
        _outcome(F.col("n_types")).alias("outcome"),
        message.alias("message"),
    )


def find_client_of_request(t: Tables, probes: DataFrame) -> DataFrame:
    """For each (service_pattern, request_date): the one guest who ordered the one service
    matching the pattern on that day. Each step must find exactly one row."""
    p = probes.select("service_pattern", "request_date").distinct()
    s = t.service.select("id", "service_name")
    patterns = p.select("service_pattern").distinct()
    found = (
        like_matches(patterns, "service_pattern", s, "service_name")
        .groupBy("service_pattern")
        .agg(F.count("id").alias("n_services"), F.min("id").alias("service_id"))
    )
    svc = patterns.join(found, "service_pattern", "left").na.fill(0, ["n_services"])
    req = t.service_request.groupBy("service_id", "service_request_date").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("reservation_id").alias("reservation_id")
    )
    step1 = p.join(svc, "service_pattern", "left")
    step2 = step1.join(
        req,
        (step1["service_id"] == req["service_id"])
        & (step1["request_date"] == req["service_request_date"])
        & (step1["n_services"] == 1),
        "left",
    ).select(step1["*"], req["n_requests"], req["reservation_id"])
    # Only the stays and guests that a probe reaches are aggregated, not whole tables.
    wanted_stays = step2.where(F.col("n_requests") == 1).select(F.col("reservation_id").alias("id")).distinct()
    res = (
        t.reservation.join(wanted_stays, "id", "left_semi")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_reservations"), F.min("client_passport").alias("passport"))
    )
    wanted_guests = res.where(F.col("n_reservations") == 1).select(F.col("passport").alias("passport_number")).distinct()
    cli = (
        t.client.join(wanted_guests, "passport_number", "left_semi")
        .groupBy("passport_number")
        .agg(F.count(F.lit(1)).alias("n_clients"), F.min(F.struct("first_name", "last_name")).alias("name"))
    )
    step3 = step2.join(
        res, (step2["reservation_id"] == res["id"]) & (step2["n_requests"] == 1), "left"
    ).select(step2["*"], res["n_reservations"], res["passport"])
    step4 = step3.join(
        cli, (step3["passport"] == cli["passport_number"]) & (step3["n_reservations"] == 1), "left"
    ).select(step3["*"], cli["n_clients"], cli["name"])
    outcome = (
        F.when(F.col("n_services") != 1, _outcome(F.col("n_services")))
        .when(F.coalesce(F.col("n_requests"), F.lit(0)) != 1, _outcome(F.col("n_requests")))
        .when(F.coalesce(F.col("n_reservations"), F.lit(0)) != 1, _outcome(F.col("n_reservations")))
        .otherwise(_outcome(F.col("n_clients")))
    )
    day = F.date_format("request_date", "yyyy-MM-dd")
    first = F.when(F.col("outcome") == "ok", F.col("name.first_name"))
    last = F.when(F.col("outcome") == "ok", F.col("name.last_name"))
    message = F.when(
        F.col("outcome") == "ok",
        F.concat(
            F.col("service_pattern"),
            F.lit(" was ordered by "),
            full_name(F.col("name.first_name"), F.col("name.last_name")),
            F.lit(" on the date "),
            day,
            F.lit("."),
        ),
    ).when(
        F.col("outcome") == "not_found",
        F.concat(F.col("service_pattern"), F.lit(" was not ordered on the date "), day, F.lit(" or does not exist.")),
    )
    return step4.withColumn("outcome", outcome).select(
        "service_pattern",
        "request_date",
        first.alias("first_name"),
        last.alias("last_name"),
        "outcome",
        message.alias("message"),
    )


def arrival_status(t: Tables, as_of: str | dt.datetime = DEFAULT_AS_OF, corrected: bool = False) -> DataFrame:
    """One sentence per stay. In the standard wording the in-house branch can never
    hold and the past phrase lacks its leading space; ``corrected`` fixes both."""
    r, c = t.reservation, t.client
    now = as_of_literal(as_of)
    name = full_name(c["first_name"], c["last_name"])
    past = at_midnight(r["arrival"]) < now
    if corrected:
        today = now.cast("date")
        phrase = (
            F.when((r["arrival"] <= today) & (today <= r["departure"]), F.lit(" is currently in the hotel"))
            .when(past, F.lit(" already arrived in the past"))
            .otherwise(F.lit(" will arrive in the future"))
        )
    else:
        phrase = F.when(past, F.lit("already arrived in the past")).otherwise(F.lit(" will arrive in the future"))
    return r.join(c, r["client_passport"] == c["passport_number"], "inner").select(
        r["id"], F.concat(name, phrase).alias("status")
    )


def lookup_reservations(t: Tables, probes: DataFrame) -> DataFrame:
    """Find the one stored stay equal on guest, room and both dates for each probe, with
    its booked amount and its room category's current nightly price."""
    keys = ["client_passport", "suite_number", "arrival", "departure"]
    p = probes.select(*keys).distinct()
    r = t.reservation.join(p, keys, "left_semi")
    found = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.min("sum").alias("sum")
    )
    s, y = t.suite, t.suite_type
    rate = s.join(y, s["suite_type_id"] == y["id"], "inner").select(
        s["suite_number"].alias("_suite"), y["price"]
    )
    out = p.join(found, keys, "left").join(rate, F.col("suite_number") == F.col("_suite"), "left")
    ok = F.col("n") == 1
    return out.select(
        *keys,
        F.when(ok, F.col("id")).alias("id"),
        F.when(ok, F.col("sum")).alias("sum"),
        F.when(ok, F.col("price")).alias("price"),
        _outcome(F.col("n")).alias("outcome"),
    )


def first_rows(df: DataFrame, n: int, key: str) -> DataFrame:
    """The first n rows by key: a distributed top-k (per-partition top n, then a merge)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def price_drift(t: Tables) -> DataFrame:
    """Stays whose amount fixed at booking differs from today's rate times nights."""
    r, s, y = t.reservation, t.suite, t.suite_type
    nights = _nights(r)
    current = (y["price"] * nights.cast("decimal(10,0)")).cast(MONEY)
    joined = r.join(s, r["suite_number"] == s["suite_number"], "inner").join(
        y, s["suite_type_id"] == y["id"], "inner"
    )
    out = joined.select(
        r["id"], r["suite_number"], nights.alias("nights"), r["sum"], current.alias("current_total")
    )
    return out.where(F.col("sum") != F.col("current_total")).withColumn(
        "difference", (F.col("sum") - F.col("current_total")).cast(MONEY)
    )


def suites_outside_catalogue(t: Tables) -> DataFrame:
    """Rooms missing from the catalogue, with the reason; only a missing layout still
    allows pricing."""
    s = t.suite
    types = t.suite_type.select(F.col("id").alias("_type")).distinct()
    specs = t.suite_type_spec.select(F.col("suite_type_id").alias("_spec")).distinct()
    flagged = s.join(types, s["suite_type_id"] == types["_type"], "left").join(
        specs, s["suite_type_id"] == specs["_spec"], "left"
    )
    reason = (
        F.when(F.col("suite_type_id").isNull(), "no_category")
        .when(F.col("_type").isNull(), "unknown_category")
        .when(F.col("_spec").isNull(), "no_layout")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("suite_number", "suite_type_id", "reason", (F.col("reason") == "no_layout").alias("priceable"))
    )


def service_usage_by_service(t: Tables) -> DataFrame:
    per = t.service_request.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("service_request_date").alias("first_date"),
        F.max("service_request_date").alias("last_date"),
    )
    s = t.service
    return per.join(s, per["service_id"] == s["id"], "inner").select(
        per["service_id"],
        s["service_name"],
        per["requests"],
        per["first_date"],
        per["last_date"],
        (s["service_price"] * per["requests"].cast("decimal(20,0)")).cast(MONEY).alias("revenue"),
    )


def guest_stay_history(t: Tables) -> DataFrame:
    r = t.reservation
    per = r.groupBy("client_passport").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(_nights(r)).cast("bigint").alias("nights"),
        F.sum("sum").cast("decimal(28,4)").alias("booked_total"),
        F.min("arrival").alias("first_arrival"),
        F.max("departure").alias("last_departure"),
    )
    known = t.client.select(F.col("passport_number").alias("_known")).distinct()
    return per.join(known, per["client_passport"] == known["_known"], "left").select(
        "client_passport",
        "stays",
        "nights",
        "booked_total",
        "first_arrival",
        "last_departure",
        F.col("_known").isNotNull().alias("known_guest"),
    )


def suite_occupancy_by_month(t: Tables) -> DataFrame:
    """Nights per room and calendar month. A stay is cut at month boundaries (at most a few
    pieces per stay), never exploded into single nights."""
    r = t.reservation.where(F.col("departure") > F.col("arrival"))
    last_night = F.date_sub("departure", 1)
    months = F.sequence(F.trunc("arrival", "month"), F.trunc(last_night, "month"), F.expr("INTERVAL 1 MONTH"))
    pieces = r.select("suite_number", "arrival", "departure", F.explode(months).alias("month"))
    start = F.greatest(F.col("arrival"), F.col("month"))
    end = F.least(F.col("departure"), F.add_months(F.col("month"), 1))
    return pieces.groupBy("suite_number", "month").agg(
        F.sum(F.datediff(end, start)).cast("bigint").alias("occupied_nights"),
        F.count(F.lit(1)).alias("stays"),
    )


def booked_revenue_by_suite_type(t: Tables) -> DataFrame:
    r = t.reservation
    per = r.groupBy("suite_number", F.trunc("arrival", "month").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(_nights(r)).cast("bigint").alias("nights"),
        F.sum("sum").alias("booked"),
    )
    s, y = t.suite, t.suite_type
    joined = per.join(s, "suite_number", "inner").join(y, s["suite_type_id"] == y["id"], "inner")
    return joined.groupBy(y["id"].alias("suite_type_id"), y["name"], per["arrival_month"]).agg(
        F.sum("stays").cast("bigint").alias("stays"),
        F.sum("nights").cast("bigint").alias("nights"),
        F.sum("booked").cast("decimal(28,4)").alias("booked_total"),
    )


def service_spend_per_reservation(t: Tables) -> DataFrame:
    q, s = t.service_request, t.service
    priced = q.join(s, q["service_id"] == s["id"], "left")
    per = priced.groupBy(q["reservation_id"]).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(s["service_price"]).alias("services")
    )
    r = t.reservation
    out = r.join(per, r["id"] == per["reservation_id"], "left")
    services_total = F.coalesce(F.col("services"), F.lit(0)).cast("decimal(28,4)")
    return out.select(
        r["id"],
        r["client_passport"],
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
        services_total.alias("services_total"),
        r["sum"],
        (r["sum"] + services_total).cast("decimal(28,4)").alias("grand_total"),
    )


def daily_house_count(t: Tables) -> DataFrame:
    """Arrivals, departures and guests in the house per calendar day.

    Stays are first reduced to per-day arrival and departure counts (the calendar is a few
    thousand days whatever the number of stays); the running in-house total is then a
    cumulative sum over that small calendar."""
    r = t.reservation
    valid = F.col("arrival") < F.col("departure")
    arr = r.groupBy(F.col("arrival").alias("day")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count(F.when(valid, 1)).alias("in_starts")
    )
    dep = r.groupBy(F.col("departure").alias("day")).agg(
        F.count(F.lit(1)).alias("departures"), F.count(F.when(valid, 1)).alias("in_ends")
    )
    span = r.agg(F.min("arrival").alias("lo"), F.max("departure").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    cal = days.join(arr, "day", "left").join(dep, "day", "left").na.fill(
        0, ["arrivals", "in_starts", "departures", "in_ends"]
    )
    from pyspark.sql import Window

    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return cal.select(
        "day",
        F.col("arrivals").cast("bigint").alias("arrivals"),
        F.col("departures").cast("bigint").alias("departures"),
        (F.sum("in_starts").over(w) - F.sum("in_ends").over(w)).cast("bigint").alias("in_house"),
    )


def _stays_by_type(t: Tables) -> DataFrame:
    r, s, y = t.reservation, t.suite, t.suite_type
    return r.join(s, r["suite_number"] == s["suite_number"], "inner").join(
        y, s["suite_type_id"] == y["id"], "inner"
    ).select(y["id"].alias("suite_type_id"), r["client_passport"], _nights(r).alias("nights"))


def approx_distinct_guests_per_suite_type(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ sketches per category, merged across partitions."""
    return _stays_by_type(t).groupBy("suite_type_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.approx_count_distinct("client_passport", rsd).cast("double").alias("approx_guests"),
    )


def approx_nights_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna summaries per category, merged across partitions."""
    q = F.percentile_approx("nights", [0.5, 0.9, 0.99], accuracy)
    return (
        _stays_by_type(t)
        .groupBy("suite_type_id")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select(
            "suite_type_id",
            "stays",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def first_suites(t: Tables, n: int = 2) -> DataFrame:
    return first_rows(t.suite, n, "suite_number")


def occupancy_by_floor_and_month(t: Tables) -> DataFrame:
    """Room-nights sold per floor and calendar month against the room-nights the floor
    offers (its stored rooms times the days of the month). Stays are cut at month
    boundaries and summed per room before the small room table is joined."""
    per_room = suite_occupancy_by_month(t).select("suite_number", "month", "occupied_nights")
    from hostelry.operators.views import floor_of

    rooms = t.suite.select("suite_number", floor_of(F.col("suite_number")).alias("floor"))
    per_floor_rooms = rooms.groupBy("floor").agg(F.count(F.lit(1)).alias("rooms"))
    sold = (
        per_room.join(rooms, "suite_number", "inner")
        .groupBy("floor", "month")
        .agg(F.sum("occupied_nights").cast("bigint").alias("booked_nights"))
    )
    days = F.datediff(F.add_months(F.col("month"), 1), F.col("month"))
    out = sold.join(per_floor_rooms, "floor", "inner").withColumn(
        "available_nights", (F.col("rooms") * days).cast("bigint")
    )
    return out.select(
        "floor",
        "month",
        F.col("rooms").cast("bigint").alias("rooms"),
        "booked_nights",
        "available_nights",
        (F.col("booked_nights") / F.col("available_nights")).alias("occupancy"),
    )


def overbooked_nights(t: Tables) -> DataFrame:
    """Every (room, night) on which more than one stored stay is in the house. Per-room
    running totals over the days stays start or end give the count between consecutive
    such days; only the overbooked stretches are expanded into nights."""
    from pyspark.sql import Window

    r = t.reservation.where(
        F.col("suite_number").isNotNull() & (F.col("arrival") < F.col("departure"))
    )
    events = (
        r.select("suite_number", F.col("arrival").alias("day"), F.lit(1).alias("delta"))
        .unionByName(r.select("suite_number", F.col("departure").alias("day"), F.lit(-1).alias("delta")))
        .groupBy("suite_number", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy("suite_number").orderBy("day")
    stretches = events.withColumn(
        "in_house", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("until", F.lead("day").over(w))
    crowded = stretches.where((F.col("in_house") > 1) & F.col("until").isNotNull())
    return crowded.select(
        "suite_number",
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("until"), 1))).alias("night"),
        F.col("in_house").cast("bigint").alias("stays"),
    )


def monthly_revenue(t: Tables) -> DataFrame:
    """Per calendar month: stays arriving and their booked amounts, service requests dated
    in the month and their value at current service prices, and the two together. Both
    facts are reduced to months (a bounded calendar) before they meet."""
    r = t.reservation
    stays = r.groupBy(F.trunc("arrival", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum("sum").alias("booked")
    )
    q, s = t.service_request, t.service
    priced = q.join(s, q["service_id"] == s["id"], "left")
    services = priced.groupBy(F.trunc(q["service_request_date"], "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(s["service_price"]).alias("services")
    )
    out = stays.join(services, "month", "full")
    booked = F.coalesce(F.col("booked"), F.lit(0)).cast("decimal(28,4)")
    served = F.coalesce(F.col("services"), F.lit(0)).cast("decimal(28,4)")
    return out.where(F.col("month").isNotNull()).select(
        "month",
        F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
        booked.alias("booked_total"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        served.alias("services_total"),
        (booked + served).cast("decimal(28,4)").alias("total"),
    )


def household_contacts(t: Tables) -> DataFrame:
    """Guests linked by a shared phone number or email, directly or through other guests,
    grouped into households named by their smallest passport. An empty phone or email is a
    missing one and links nobody.

    Every guest is linked to the smallest passport of each of its contacts, so no pairs of
    guests are formed and a shared number is reduced before it is shuffled. Only households
    of two or more guests are returned."""
    g = t.client.where(F.col("passport_number").isNotNull())
    contact = F.explode(F.array(F.struct(F.lit("phone").alias("kind"), F.col("phone_number").alias("value")), F.struct(F.lit("email").alias("kind"), F.col("email").alias("value"))))
    contacts = g.select("passport_number", contact.alias("c")).where(~missing("c.value"))
    first = contacts.groupBy("c").agg(F.min("passport_number").alias("first"))
    labels = connected_components(contacts.join(first, "c"), "passport_number", "first").select(
        F.col("node").alias("passport_number"), F.col("component").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("household_size") > 1)
        .select("passport_number", F.col("label").alias("household"), F.col("household_size").cast("bigint"))
    )


def vacancy_gaps(t: Tables) -> DataFrame:
    """Every run of consecutive nights a room stands empty between its first arrival and
    its last departure. Per-room running totals over the days stays start or end give the
    guests in the house between consecutive such days; the empty stretches are the runs.
    A room's events are at most one row per calendar day, so no room is one big task."""
    from pyspark.sql import Window

    r = t.reservation.where(F.col("suite_number").isNotNull() & (F.col("arrival") < F.col("departure")))
    events = (
        r.select("suite_number", F.col("arrival").alias("day"), F.lit(1).alias("delta"))
        .unionByName(r.select("suite_number", F.col("departure").alias("day"), F.lit(-1).alias("delta")))
        .groupBy("suite_number", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy("suite_number").orderBy("day")
    stretches = events.withColumn(
        "in_house", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("until", F.lead("day").over(w))
    empty = stretches.where((F.col("in_house") == 0) & F.col("until").isNotNull())
    return empty.select(
        "suite_number",
        F.col("day").alias("first_free_night"),
        F.date_sub("until", 1).alias("last_free_night"),
        F.datediff("until", "day").cast("bigint").alias("nights"),
    )


def duplicate_guests(t: Tables) -> DataFrame:
    """Guests registered under different passports with the same first name, last name and
    birth date (exact text), with the number of passports sharing them. One aggregate per
    (names, birth date) and a join back; no guest is paired with another."""
    c = t.client.where(
        F.col("passport_number").isNotNull()
        & F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
        & F.col("birth_date").isNotNull()
    )
    keys = ["first_name", "last_name", "birth_date"]
    shared = c.groupBy(*keys).agg(F.countDistinct("passport_number").alias("passports")).where("passports > 1")
    return (
        c.join(shared, keys)
        .select("passport_number", *keys, F.col("passports").cast("bigint"))
        .distinct()
    )


def services_ordered_together(service_request: DataFrame) -> DataFrame:
    """Pairs of services that stays have, with how much more often than by chance.

    Each stay becomes one sorted list of its services. Equal lists are counted together, and
    only different lists are spelt out in pairs, which add up before they are shuffled."""
    q = service_request.where("reservation_id is not null and service_id is not null")
    stays = q.groupBy("reservation_id").agg(F.array_sort(F.collect_set("service_id")).alias("services"))
    baskets = stays.groupBy("services").agg(F.count("*").alias("stays"))
    firsts = baskets.select("services", "stays", F.posexplode("services").alias("at", "service_a"))
    rest = F.slice("services", F.col("at") + 2, F.size("services"))
    pairs = firsts.select("stays", "service_a", F.explode(rest).alias("service_b")).groupBy("service_a", "service_b").agg(
        F.sum("stays").alias("stays_together")
    )
    single = firsts.groupBy("service_a").agg(F.sum("stays").alias("stays_a"))
    other = single.select(F.col("service_a").alias("service_b"), F.col("stays_a").alias("stays_b"))
    total = baskets.agg(F.sum("stays")).scalar()
    lift = F.col("stays_together").cast("double") * total / (F.col("stays_a").cast("double") * F.col("stays_b"))
    return pairs.join(single, "service_a").join(other, "service_b").select(
        "service_a", "service_b", "stays_together", "stays_a", "stays_b", lift.alias("lift")
    )


def revpar_by_month(reservation: DataFrame, suite: DataFrame) -> DataFrame:
    """Nights sold, average daily rate and revenue per available room-night of every calendar
    month from the first to the last night. A stay is cut at month boundaries and earns the
    same on each of its nights."""
    r = reservation.where("arrival < departure").select("arrival", "departure", F.col("sum").cast("double").alias("amount"))
    next_month = lambda month: F.add_months(month, 1)
    months = lambda first, last: F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    pieces = r.select("*", F.explode(months(F.col("arrival"), F.date_sub("departure", 1))).alias("month"))
    nights = F.datediff(F.least("departure", next_month(F.col("month"))), F.greatest("arrival", "month"))
    sold = pieces.groupBy("month").agg(
        F.sum(nights).cast("bigint").alias("sold_nights"),
        F.sum(F.col("amount") * nights / F.datediff("departure", "arrival")).alias("room_revenue"),
    )
    span = sold.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    every = span.select(F.explode(months(F.col("first"), F.col("last"))).alias("month"))
    sold_nights, revenue = (F.coalesce(c, F.lit(0)) for c in ("sold_nights", "room_revenue"))
    available = suite.agg(F.count("*")).scalar() * F.datediff(next_month(F.col("month")), F.col("month"))
    return every.join(sold, "month", "left").select(
        "month",
        available.alias("available_nights"),
        sold_nights.alias("sold_nights"),
        revenue.cast("double").alias("room_revenue"),
        F.when(sold_nights > 0, revenue / sold_nights).alias("adr"),
        F.when(available > 0, revenue / available).alias("revpar"),
    )

"""Validated writes: inserts with all of their checks, batch-wise.

Each ingest dedupes redelivered copies of a ``seq``, turns empty strings into NULL (they
count as missing), evaluates every rule of the target table as a column, runs the
key and order-dependent rules as joins, and gives accepted rows new ids in ``seq`` order.
The result keeps one row per input ``seq`` with ``accepted`` and the sorted, comma-separated
``rules`` that failed, so accepted plus rejected always equals the input."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.functions import (
    as_of_literal,
    assign_ids,
    byte_length,
    empty_as_null,
    parse_date_text,
    rule_list,
    violated,
)
from hostelry.operators import bookings
from hostelry.operators.quality import first_seen, status_number
from hostelry.schema import (
    EMAIL_PATTERN,
    MONEY,
    PAYMENT_OPTIONS,
    PHONE_PATTERN,
    STATUSES,
    SUITE_NUMBER_MAX,
    SUITE_NUMBER_MIN,
    SUITE_VARIANTS,
    WIDTHS,
    Tables,
)


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest key in use (0 for an empty table): one scan of one column."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags)


def _keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias)).distinct()


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


# ---------------------------------------------------------------------------------------
# Guests


_GUEST_TEXT = [
    "passport_number",
    "first_name",
    "last_name",
    "permanent_residence",
    "temporary_residence",
    "phone_number",
    "email",
]


def _checked_guests(batch: DataFrame) -> DataFrame:
    """One row per seq with ``birth_date`` as a date, and the failed row rules in ``_pre``."""
    g = batch.dropDuplicates(["seq"]).select(
        "seq",
        *[empty_as_null(c).alias(c) for c in _GUEST_TEXT],
        empty_as_null("birth_date").alias("_birth_text"),
    )
    g = g.withColumn("birth_date", parse_date_text("_birth_text"))
    flags = {
        "not_null": _any([F.col(c).isNull() for c in _GUEST_TEXT + ["_birth_text"]]),
        "date_format": F.col("_birth_text").isNotNull() & F.col("birth_date").isNull(),
        "length": _any([_flag(byte_length(c) > w) for c, w in WIDTHS["client"].items()]),
        "phone_format": violated(F.col("phone_number").rlike(PHONE_PATTERN)),
        "email_format": violated(F.col("email").rlike(EMAIL_PATTERN)),
    }
    return g.withColumn("_pre", rule_list(flags))


def ingest_clients(
    t: Tables, batch: DataFrame, as_of: str | dt.datetime, known_passports: DataFrame | None = None
) -> DataFrame:
    """Register guests. Every row is stamped with ``as_of`` as its registration time.
    ``known_passports`` (one column ``passport_number``, repeats allowed) may stand in for
    the stored guests, so a caller running many small batches keeps a reduced copy."""
    g = _checked_guests(batch)
    passing = g.where(F.col("_pre").isNull()).select("seq", "passport_number")
    repeats = first_seen(passing, "passport_number").where("_repeat").select("seq")
    stored = known_passports if known_passports is not None else t.client
    known = passing.join(
        _keys(stored, "passport_number", "passport_number"), "passport_number", "left_semi"
    ).select("seq")
    clash = repeats.unionByName(known).distinct().withColumn("_pk", F.lit(True))
    g = g.join(clash, "seq", "left")
    rules = F.when(F.col("_pk"), F.lit("primary_key")).otherwise(F.col("_pre"))
    return g.select(
        "seq",
        rules.isNull().alias("accepted"),
        rules.alias("rules"),
        "passport_number",
        "first_name",
        "last_name",
        "birth_date",
        "permanent_residence",
        "temporary_residence",
        "phone_number",
        "email",
        as_of_literal(as_of).alias("registration_date"),
    )


def check_guest_feed(batch: DataFrame) -> DataFrame:
    """Every registration (one row per seq) with the row rules that it fails; a known passport
    fails none."""
    return _checked_guests(batch).select("seq", F.col("_pre").alias("rules"), *_GUEST_TEXT, "birth_date")


def merge_guests(client: DataFrame, checked: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The guest table after the passing rows of :func:`check_guest_feed`, with ``change``.

    A new passport's first row decides who the guest is. The last row of any passport decides
    its contact data. Both are aggregates, so a passport that repeats often costs one row per
    task, and only one row per passport meets the stored guests."""
    contact = ["permanent_residence", "temporary_residence", "phone_number", "email"]
    person = ["first_name", "last_name", "birth_date"]
    sent = (
        checked.where(F.col("rules").isNull())
        .groupBy(F.col("passport_number").alias("_passport"))
        .agg(F.min(F.struct("seq", *person)).alias("_first"), F.max(F.struct("seq", *contact)).alias("_last"))
    )
    both = client.join(sent, client["passport_number"] == sent["_passport"], "full")
    new, named = F.col("passport_number").isNull(), F.col("_passport").isNotNull()
    return both.select(
        F.coalesce("passport_number", "_passport").alias("passport_number"),
        *[F.when(new, F.col(f"_first.{c}")).otherwise(F.col(c)).alias(c) for c in person],
        *[F.when(named, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in contact],
        F.when(new, as_of_literal(as_of)).otherwise(F.col("registration_date")).alias("registration_date"),
        F.when(new, "inserted").when(named, "updated").otherwise("unchanged").alias("change"),
    )


# ---------------------------------------------------------------------------------------
# Bookings


def ingest_reservations(
    t: Tables,
    batch: DataFrame,
    as_of: str | dt.datetime | None = None,
    overlap: str = "endpoints",
    stays: DataFrame | None = None,
    start_id: int | None = None,
) -> DataFrame:
    """Validate, price and admit booking requests. Cheap row rules run first, then key
    lookups, then availability against stored stays, then first-come-first-served
    admission among the survivors.

    ``stays`` may give the stored stays already reduced by
    :func:`bookings.stay_intervals` (rows with equal intervals may repeat; their counts
    add up), and ``start_id`` the largest id in use, so that a caller running many small
    batches does not rescan the reservation table for them each time."""
    b = batch.dropDuplicates(["seq"]).select(
        "seq",
        empty_as_null("client_passport").alias("client_passport"),
        "suite_number",
        empty_as_null("arrival").alias("_arrival_text"),
        empty_as_null("departure").alias("_departure_text"),
        empty_as_null("payment_option").alias("payment_option"),
    )
    b = b.withColumn("arrival", parse_date_text("_arrival_text")).withColumn(
        "departure", parse_date_text("_departure_text")
    )
    clients = _keys(t.client, "passport_number", "_known_client")
    rates = bookings.suite_rates(t)
    b = b.join(clients, b["client_passport"] == clients["_known_client"], "left").join(
        rates, b["suite_number"] == rates["_rate_suite"], "left"
    )
    flags = {
        "not_null": _any(
            [F.col(c).isNull() for c in ["client_passport", "suite_number", "_arrival_text", "_departure_text", "payment_option"]]
        ),
        "date_format": (F.col("_arrival_text").isNotNull() & F.col("arrival").isNull())
        | (F.col("_departure_text").isNotNull() & F.col("departure").isNull()),
        "length": _flag(byte_length("client_passport") > WIDTHS["reservation"]["client_passport"]),
        "domain": violated(F.col("payment_option").isin(*PAYMENT_OPTIONS)),
        "date_order": violated(F.col("arrival") < F.col("departure")),
        "unknown_client": F.col("client_passport").isNotNull() & F.col("_known_client").isNull(),
        "unknown_suite": F.col("suite_number").isNotNull() & F.col("_rate_suite").isNull(),
        "unpriced": F.col("_rate_suite").isNotNull() & F.col("price").isNull(),
    }
    if as_of is not None:
        flags["past_date"] = _flag(bookings.is_past(F.col("arrival"), as_of)) | _flag(
            bookings.is_past(F.col("departure"), as_of)
        )
    b = b.withColumn("_pre", rule_list(flags))
    passing = b.where(F.col("_pre").isNull()).select("seq", "suite_number", "arrival", "departure")
    stored = stays if stays is not None else bookings.stay_intervals(t.reservation)
    verdict = bookings.admit_against(passing, stored, overlap)
    b = b.join(verdict.select("seq", F.col("accepted").alias("_admitted")), "seq", "left")
    rules = F.when(F.col("_admitted") == F.lit(False), F.lit("conflict")).otherwise(F.col("_pre"))
    b = b.withColumn("rules", rules).withColumn("accepted", F.col("rules").isNull())
    nights = F.datediff("departure", "arrival").cast("decimal(10,0)")
    first = start_id if start_id is not None else max_id(t.reservation)
    b = assign_ids(b, "seq", first, where=F.col("accepted"))
    return b.select(
        "seq",
        "accepted",
        "rules",
        "id",
        "client_passport",
        "suite_number",
        "arrival",
        "departure",
        "payment_option",
        F.when(F.col("accepted"), (F.col("price") * nights).cast(MONEY)).alias("sum"),
    )


def update_reservations(t: Tables, changes: DataFrame, overlap: str = "endpoints") -> DataFrame:
    """Apply full new values to stored stays. One change per stay is allowed (later ones
    are ``repeated_change``). A change is checked against the stored stays of its new room
    with other ids, at their stored dates, then against earlier accepted changes."""
    r = t.reservation
    c = changes.select("seq", "reservation_id", "suite_number", "arrival", "departure", "payment_option")
    ids = _keys(r, "id", "_known_id")
    rates = bookings.suite_rates(t)
    c = c.join(ids, c["reservation_id"] == ids["_known_id"], "left").join(
        rates, c["suite_number"] == rates["_rate_suite"], "left"
    )
    firsts = changes.groupBy("reservation_id").agg(F.min("seq").alias("_first"))
    c = c.join(firsts, "reservation_id", "left")
    flags = {
        "unknown_reservation": F.col("_known_id").isNull(),
        "repeated_change": _flag(F.col("seq") > F.col("_first")),
        "domain": violated(F.col("payment_option").isin(*PAYMENT_OPTIONS)),
        "date_order": violated(F.col("arrival") < F.col("departure")),
        "unknown_suite": F.col("suite_number").isNotNull() & F.col("_rate_suite").isNull(),
        "unpriced": F.col("_rate_suite").isNotNull() & F.col("price").isNull(),
    }
    c = c.withColumn("_pre", rule_list(flags))
    passing = c.where(F.col("_pre").isNull()).select("seq", "reservation_id", "suite_number", "arrival", "departure")
    # Clashes with every stored stay, minus the clash with the stay's own stored row.
    every = bookings.conflict_counts(passing, bookings.stay_intervals(r), overlap)
    own_rows = passing.join(
        r.select(F.col("id").alias("reservation_id"), F.col("suite_number").alias("_os"), F.col("arrival").alias("_oa"), F.col("departure").alias("_od")),
        "reservation_id",
    ).where(F.col("_os") == F.col("suite_number"))
    clash = bookings.CLASH_RULES[overlap](F.col("_oa"), F.col("_od"), F.col("arrival"), F.col("departure"))
    own = own_rows.where(clash).groupBy("seq").agg(F.count(F.lit(1)).alias("_own"))
    counts = (
        every.join(own, "seq", "left")
        .select("seq", (F.col("conflict_count") - F.coalesce("_own", F.lit(0))).alias("conflict_count"))
        .where(F.col("conflict_count") > 0)
    )
    verdict = bookings.admit_against(passing.drop("reservation_id"), None, overlap, stored_counts=counts)
    c = c.join(verdict.select("seq", F.col("accepted").alias("_admitted")), "seq", "left")
    rules = F.when(F.col("_admitted") == F.lit(False), F.lit("conflict")).otherwise(F.col("_pre"))
    c = c.withColumn("rules", rules).withColumn("accepted", F.col("rules").isNull())
    nights = F.datediff("departure", "arrival").cast("decimal(10,0)")
    return c.select(
        "seq",
        "accepted",
        "rules",
        "reservation_id",
        "suite_number",
        "arrival",
        "departure",
        "payment_option",
        F.when(F.col("accepted"), (F.col("price") * nights).cast(MONEY)).alias("sum"),
    )


def apply_reservation_changes(reservation: DataFrame, outcome: DataFrame) -> DataFrame:
    """New reservation snapshot: accepted changes replace their rows (the guest stays)."""
    acc = outcome.where("accepted").select(
        F.col("reservation_id").alias("id"),
        F.col("suite_number").alias("_ns"),
        F.col("arrival").alias("_na"),
        F.col("departure").alias("_nd"),
        F.col("payment_option").alias("_np"),
        F.col("sum").alias("_nsum"),
    )
    joined = reservation.join(acc, "id", "left")
    changed = F.col("_ns").isNotNull()
    return joined.select(
        "id",
        "client_passport",
        F.when(changed, F.col("_ns")).otherwise(F.col("suite_number")).alias("suite_number"),
        F.when(changed, F.col("_na")).otherwise(F.col("arrival")).alias("arrival"),
        F.when(changed, F.col("_nd")).otherwise(F.col("departure")).alias("departure"),
        F.when(changed, F.col("_np")).otherwise(F.col("payment_option")).alias("payment_option"),
        F.when(changed, F.col("_nsum")).otherwise(F.col("sum")).alias("sum"),
    )


# ---------------------------------------------------------------------------------------
# Services and requests


def ingest_services(t: Tables, batch: DataFrame) -> DataFrame:
    """Add services; status text is converted to a number. Prices have no sign rule and
    names may repeat."""
    s = batch.dropDuplicates(["seq"]).select(
        "seq",
        empty_as_null("service_name").alias("service_name"),
        "service_price",
        empty_as_null("service_status").alias("_status_text"),
    )
    number = status_number(F.col("_status_text"))
    s = s.withColumn("_status", number)
    flags = {
        "not_null": F.col("service_name").isNull() | F.col("service_price").isNull() | F.col("_status_text").isNull(),
        "length": _flag(byte_length("service_name") > WIDTHS["service"]["service_name"]),
        "conversion": F.col("_status_text").isNotNull() & F.col("_status").isNull(),
        "domain": F.col("_status").isNotNull() & ~F.col("_status").isin(*STATUSES),
    }
    s = s.withColumn("rules", rule_list(flags)).withColumn("accepted", F.col("rules").isNull())
    s = assign_ids(s, "seq", max_id(t.service), where=F.col("accepted"))
    # A whole number too long for the column stays out of it.
    stored = F.when(F.col("_status").isNotNull(), F.trim("_status_text").try_cast("smallint"))
    return s.select(
        "seq",
        "accepted",
        "rules",
        "id",
        "service_name",
        "service_price",
        stored.alias("service_status"),
    )


def ingest_service_requests(
    t: Tables, batch: DataFrame, reservation: DataFrame | None = None, start_id: int | None = None
) -> DataFrame:
    """Add service requests; the request date must fall within its stay, both end days
    included. A service's status does not matter. ``start_id`` is the largest request id
    in use, when the caller already knows it."""
    q = batch.dropDuplicates(["seq"]).select(
        "seq", empty_as_null("service_request_date").alias("_date_text"), "service_id", "reservation_id"
    )
    q = q.withColumn("service_request_date", parse_date_text("_date_text"))
    services = _keys(t.service, "id", "_known_service")
    stays = (reservation if reservation is not None else t.reservation).select(
        F.col("id").alias("_rid"), F.col("arrival").alias("_arr"), F.col("departure").alias("_dep")
    )
    q = q.join(services, q["service_id"] == services["_known_service"], "left").join(
        stays, q["reservation_id"] == stays["_rid"], "left"
    )
    d = F.col("service_request_date")
    flags = {
        "not_null": F.col("_date_text").isNull() | F.col("service_id").isNull() | F.col("reservation_id").isNull(),
        "date_format": F.col("_date_text").isNotNull() & d.isNull(),
        "unknown_service": F.col("service_id").isNotNull() & F.col("_known_service").isNull(),
        "unknown_reservation": F.col("reservation_id").isNotNull() & F.col("_rid").isNull(),
        "outside_stay": F.col("_rid").isNotNull() & d.isNotNull() & ((d < F.col("_arr")) | (d > F.col("_dep"))),
    }
    q = q.withColumn("rules", rule_list(flags)).withColumn("accepted", F.col("rules").isNull())
    first = start_id if start_id is not None else max_id(t.service_request)
    q = assign_ids(q, "seq", first, where=F.col("accepted"))
    return q.select("seq", "accepted", "rules", "id", "service_request_date", "service_id", "reservation_id")


def update_service_requests(t: Tables, changes: DataFrame) -> DataFrame:
    """Move stored requests to new dates (seq, id, service_request_date). A move is refused
    when the new date falls outside the stay; a refused request keeps its old date."""
    old = t.service_request.select(
        "id", F.col("service_request_date").alias("_old_date"), "service_id", "reservation_id"
    )
    stays = t.reservation.select(F.col("id").alias("_rid"), F.col("arrival").alias("_arr"), F.col("departure").alias("_dep"))
    c = changes.select("seq", "id", F.col("service_request_date").alias("_new_date"))
    c = c.join(old, "id", "inner").join(stays, F.col("reservation_id") == F.col("_rid"), "left")
    d = F.col("_new_date")
    flags = {
        "unknown_reservation": F.col("_rid").isNull(),
        "outside_stay": F.col("_rid").isNotNull() & ((d < F.col("_arr")) | (d > F.col("_dep"))),
    }
    c = c.withColumn("rules", rule_list(flags)).withColumn("accepted", F.col("rules").isNull())
    return c.select(
        "seq",
        "accepted",
        "rules",
        "id",
        F.when(F.col("accepted"), d).otherwise(F.col("_old_date")).alias("service_request_date"),
        "service_id",
        "reservation_id",
    )


def apply_request_moves(service_request: DataFrame, outcome: DataFrame) -> DataFrame:
    moved = outcome.where("accepted").select("id", F.col("service_request_date").alias("_new"))
    return service_request.join(moved, "id", "left").select(
        "id",
        F.coalesce(F.col("_new"), F.col("service_request_date")).alias("service_request_date"),
        "service_id",
        "reservation_id",
    )


# ---------------------------------------------------------------------------------------
# Rooms and categories


def ingest_suites(t: Tables, batch: DataFrame) -> DataFrame:
    """Add rooms (seq, suite_number, suite_type_id[, suite_status]); an omitted status
    defaults to available."""
    from hostelry.sources import apply_defaults

    s = apply_defaults(batch, "suite").select("seq", "suite_number", "suite_type_id", "suite_status")
    types = _keys(t.suite_type, "id", "_known_type")
    stored = _keys(t.suite, "suite_number", "_stored_number")
    s = s.join(types, s["suite_type_id"] == types["_known_type"], "left").join(
        stored, s["suite_number"] == stored["_stored_number"], "left"
    )
    flags = {
        "range": violated(F.col("suite_number").between(SUITE_NUMBER_MIN, SUITE_NUMBER_MAX)),
        "domain": violated(F.col("suite_status").isin(*STATUSES)),
        "unknown_type": F.col("suite_type_id").isNotNull() & F.col("_known_type").isNull(),
    }
    # Of the rows that break no other rule the first one for a number is stored; rejected rows
    # block nothing.
    free = s.where(~_any(list(flags.values())) & F.col("_stored_number").isNull())
    taken = free.groupBy(F.col("suite_number").alias("_number")).agg(F.min("seq").alias("_taken_by"))
    s = s.join(taken, s["suite_number"] == taken["_number"], "left")
    flags["primary_key"] = F.col("_stored_number").isNotNull() | _flag(F.col("seq") > F.col("_taken_by"))
    s = s.withColumn("rules", rule_list(flags)).withColumn("accepted", F.col("rules").isNull())
    return s.select("seq", "accepted", "rules", "suite_number", "suite_type_id", F.col("suite_status").cast("smallint"))


def admit_unique(rows: DataFrame, key_sets: list[list[str]]) -> DataFrame:
    """Accept rows in ascending seq unless an earlier *accepted* row shares any of the
    unique keys. Runs in parallel rounds: a row is accepted when it has the smallest seq
    among undecided rows on every one of its keys; rows sharing a key with a newly
    accepted row are refused. The undecided row with the smallest seq is always accepted,
    so every round makes progress and the loop ends. Returns (seq, accepted)."""
    from hostelry.session import ensure_checkpoint_dir

    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    cols = sorted({c for ks in key_sets for c in ks})
    pending = rows.select("seq", *cols).checkpoint()
    decided = []
    while not pending.isEmpty():
        marked = pending
        for i, ks in enumerate(key_sets):
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ks])
            low = pending.where(present).groupBy(*ks).agg(F.min("seq").alias(f"_low{i}"))
            marked = marked.join(low, ks, "left")
        root = reduce(
            lambda a, b: a & b,
            [F.coalesce(F.col(f"_low{i}") == F.col("seq"), F.lit(True)) for i in range(len(key_sets))],
        )
        marked = marked.withColumn("_root", root).checkpoint()
        roots = marked.where("_root").select("seq", *cols)
        rest = marked.where(~F.col("_root")).select("seq", *cols)
        refused = None
        for ks in key_sets:
            hit = rest.join(roots.select(*ks).distinct(), ks, "left_semi").select("seq")
            refused = hit if refused is None else refused.unionByName(hit)
        refused = refused.distinct()
        decided.append(roots.select("seq", F.lit(True).alias("accepted")))
        decided.append(refused.select("seq", F.lit(False).alias("accepted")))
        pending = rest.join(refused, "seq", "left_anti").checkpoint()
    out = decided[0] if decided else spark.createDataFrame([], "seq long, accepted boolean")
    for part in decided[1:]:
        out = out.unionByName(part)
    return out


def ingest_suite_types(batch: DataFrame, existing: Tables | None = None) -> DataFrame:
    """Add categories with their layouts from wide rows (seq, name, capacity, price,
    suite_variant, beds_count, rooms_count). A row makes both a category and its layout,
    sharing one new id, or neither. Names and (variant, beds, rooms) must be unique."""
    b = batch.select(
        "seq",
        empty_as_null("name").alias("name"),
        "capacity",
        "price",
        "suite_variant",
        "beds_count",
        "rooms_count",
    )
    six = ["name", "capacity", "price", "suite_variant", "beds_count", "rooms_count"]
    v, rooms = F.col("suite_variant"), F.col("rooms_count")
    flags = {
        "not_null": _any([F.col(c).isNull() for c in six]),
        "length": _flag(byte_length("name") > WIDTHS["suite_type"]["name"]),
        "range": _any([violated(F.col(c) > 0) for c in ["capacity", "price", "beds_count", "rooms_count"]]),
        "domain": violated(v.isin(*SUITE_VARIANTS)),
        "consistency": _flag((v == "ROOM") & (rooms != 1)) | _flag((v == "APARTMENT") & ~(rooms > 1)),
    }
    b = b.withColumn("_pre", rule_list(flags))
    layout = ["suite_variant", "beds_count", "rooms_count"]
    passing = b.where(F.col("_pre").isNull())
    start = 0
    if existing is not None:
        start = max_id(existing.suite_type)
        taken_names = existing.suite_type.select("name")
        taken_layouts = existing.suite_type_spec.select(*layout)
        blocked = passing.join(taken_names, "name", "left_semi").select("seq").unionByName(
            passing.join(taken_layouts, layout, "left_semi").select("seq")
        )
        passing = passing.join(blocked, "seq", "left_anti")
    verdict = admit_unique(passing, [["name"], layout])
    b = b.join(verdict.select("seq", F.col("accepted").alias("_admitted")), "seq", "left")
    in_store = F.col("_pre").isNull() & F.col("_admitted").isNull()
    rules = F.when(in_store | (F.col("_admitted") == F.lit(False)), F.lit("unique")).otherwise(F.col("_pre"))
    b = b.withColumn("rules", rules).withColumn("accepted", F.col("rules").isNull())
    b = assign_ids(b, "seq", start, where=F.col("accepted"))
    return b.select("seq", "accepted", "rules", "id", *six)


def split_suite_types(outcome: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted wide rows as (suite_type, suite_type_spec) rows sharing their new id."""
    acc = outcome.where("accepted")
    types = acc.select("id", "name", "capacity", "price")
    specs = acc.select(F.col("id").alias("suite_type_id"), "suite_variant", "beds_count", "rooms_count")
    return types, specs


# ---------------------------------------------------------------------------------------
# Deletes


def delete_suite_types(t: Tables, keys: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove categories (keys: one column ``suite_type_id``). Rooms of a removed category
    stay, with no category; a category that still has a layout is blocked.

    Returns (outcome, new suite_type, new suite)."""
    k = keys.select(F.col("suite_type_id").cast("bigint")).distinct()
    types = _keys(t.suite_type, "id", "_type")
    specs = _keys(t.suite_type_spec, "suite_type_id", "_spec")
    rooms = t.suite.groupBy("suite_type_id").agg(F.count(F.lit(1)).alias("_rooms"))
    o = k.join(types, k["suite_type_id"] == types["_type"], "left").join(
        specs, k["suite_type_id"] == specs["_spec"], "left"
    ).join(rooms, "suite_type_id", "left")
    outcome = F.when(F.col("_type").isNull(), "not_found").when(F.col("_spec").isNotNull(), "blocked").otherwise("deleted")
    o = o.select(
        "suite_type_id",
        outcome.alias("outcome"),
        F.when(outcome == "deleted", F.coalesce("_rooms", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("suites_nulled"),
    )
    gone = o.where(F.col("outcome") == "deleted").select(F.col("suite_type_id").alias("_gone"))
    new_types = t.suite_type.join(gone, t.suite_type["id"] == gone["_gone"], "left_anti")
    s = t.suite.join(gone, t.suite["suite_type_id"] == gone["_gone"], "left")
    new_suite = s.select(
        "suite_number",
        F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("suite_type_id")).alias("suite_type_id"),
        "suite_status",
    )
    return o, new_types, new_suite


CHILDREN = {
    "client": ("passport_number", [("reservation", "client_passport")]),
    "suite": ("suite_number", [("reservation", "suite_number")]),
    "reservation": ("id", [("service_request", "reservation_id")]),
    "service": ("id", [("service_request", "service_id")]),
    "suite_type": ("id", [("suite_type_spec", "suite_type_id")]),
}


def delete_unreferenced(t: Tables, name: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows (keys: one column ``key``) that no child row references; report
    blocked keys. Returns (outcome, new table)."""
    key_col, children = CHILDREN[name]
    parent = t.get(name)
    key_type = parent.schema[key_col].dataType
    k = keys.select(
        F.col("key").cast("string").alias("_text"), F.col("key").cast("string").try_cast(key_type).alias(key_col)
    ).distinct()
    present = _keys(parent, key_col, "_present")
    counts = None
    for child, column in children:
        c = t.get(child).where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key_col)).agg(
            F.count(F.lit(1)).alias("_n")
        )
        counts = c if counts is None else counts.unionByName(c)
    counts = counts.groupBy(key_col).agg(F.sum("_n").alias("_children"))
    o = k.join(present, k[key_col] == present["_present"], "left").join(counts, key_col, "left")
    n = F.coalesce(F.col("_children"), F.lit(0)).cast("bigint")
    outcome = F.when(F.col("_present").isNull(), "not_found").when(n > 0, "blocked").otherwise("deleted")
    o = o.select(
        F.lit(name).alias("table_name"),
        F.col("_text").alias("key_value"),
        outcome.alias("outcome"),
        n.alias("children"),
        F.col(key_col).alias("_key"),
    )
    gone = o.where(F.col("outcome") == "deleted").select(F.col("_key").alias(key_col))
    new_table = parent.join(gone, key_col, "left_anti")
    return o.drop("_key"), new_table

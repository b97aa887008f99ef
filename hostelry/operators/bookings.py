"""Booking rules: pricing, availability, ordered admission and in-stay checks.

Each rule is one set-based job over a whole batch, never a query per incoming row:

* pricing is a join to the (bounded) room and category tables;
* availability against stored stays is a blocked interval join against stays aggregated
  to distinct (room, arrival, departure) values, whose number is bounded by the calendar;
* first-come-first-served admission among the batch itself keeps the earliest request for
  each room and dates, and walks each run of overlapping stays once (see :func:`admit`).
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions import as_of_literal, at_midnight, parse_date_text
from hostelry.functions.intervals import (
    BLOCK_DAYS,
    CLASH,
    block_of,
    blocks_of_day,
    blocks_of_interval,
    contains_point,
    span_blocks,
)
from hostelry.schema import MONEY, Tables

OVERLAP_RULES = ("endpoints", "closed")
CLASH_RULES = CLASH


def parsed_bookings(batch: DataFrame) -> DataFrame:
    """One row per distinct seq with the date text read as dates (NULL when unreadable)."""
    return (
        batch.dropDuplicates(["seq"])
        .withColumn("arrival", parse_date_text("arrival"))
        .withColumn("departure", parse_date_text("departure"))
    )


def suite_rates(t: Tables) -> DataFrame:
    """Every stored room with the current nightly price of its category (NULL when the
    room has no category or the category is missing)."""
    s, y = t.suite, t.suite_type
    return s.join(y, s["suite_type_id"] == y["id"], "left").select(
        s["suite_number"].alias("_rate_suite"), y["price"].alias("price"), y["id"].alias("_rate_type")
    )


def price_reservations(t: Tables, batch: DataFrame) -> DataFrame:
    """Price each request at the category's current rate times the nights; any amount sent
    with the request is ignored."""
    b = parsed_bookings(batch)
    rates = suite_rates(t)
    nights = F.datediff("departure", "arrival")
    joined = b.join(rates, b["suite_number"] == rates["_rate_suite"], "left")
    return joined.select(
        "seq",
        "suite_number",
        "arrival",
        "departure",
        nights.alias("nights"),
        "price",
        (F.col("price") * nights.cast("decimal(10,0)")).cast(MONEY).alias("sum"),
        F.col("price").isNotNull().alias("priced"),
    )


def stay_intervals(reservation: DataFrame) -> DataFrame:
    """Stored stays reduced to distinct (room, arrival, departure) with multiplicity. The
    partial aggregate runs before the shuffle, so a hot room costs no more than any other."""
    return (
        reservation.where(F.col("suite_number").isNotNull() & F.col("arrival").isNotNull() & F.col("departure").isNotNull())
        .groupBy("suite_number", "arrival", "departure")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def conflict_counts(candidates: DataFrame, stays: DataFrame, overlap: str = "endpoints") -> DataFrame:
    """For each candidate (seq, suite_number, arrival, departure): the number of stays in
    ``stays`` (suite_number, arrival, departure, _n) of the same room that clash with it.
    Returns (seq, conflict_count) for candidates with at least one clash."""
    if overlap not in OVERLAP_RULES:
        raise ValueError(f"overlap must be one of {OVERLAP_RULES}")
    c = candidates.select(
        "seq", F.col("suite_number").alias("_suite"), F.col("arrival").alias("_a"), F.col("departure").alias("_d")
    ).where(F.col("_suite").isNotNull() & F.col("_a").isNotNull() & F.col("_d").isNotNull())
    s = stays.select(
        F.col("suite_number").alias("_suite"), F.col("arrival").alias("_sa"), F.col("departure").alias("_sd"), "_n"
    )
    if overlap == "endpoints":
        # Containment of a point needs sa <= sd; each candidate probes two points, and a
        # stay holding both is counted at the arrival only.
        s = s.where(F.col("_sa") <= F.col("_sd")).withColumn("_block", F.explode(blocks_of_interval(F.col("_sa"), F.col("_sd"))))
        points = c.select(
            "seq", "_suite", "_a", "_d", F.explode(F.array_distinct(F.array(F.col("_a"), F.col("_d")))).alias("_p")
        ).withColumn("_block", F.explode(blocks_of_day(F.col("_p"))))
        hits = points.join(s, ["_suite", "_block"], "inner").where(contains_point(F.col("_sa"), F.col("_sd"), F.col("_p")))
        first_point = (F.col("_p") == F.col("_a")) | ~contains_point(F.col("_sa"), F.col("_sd"), F.col("_a"))
        hits = hits.where(first_point)
    else:
        # Of two stays that share days, one begins while the other lasts. Those that begin
        # together count as the candidate beginning within the stored stay.
        def in_blocks(stays: DataFrame, begins_within: Column, lasts: Column) -> DataFrame:
            roles = stays.withColumn("_within", F.explode(F.array(F.lit(True), F.lit(False))))
            return roles.withColumn("_block", F.explode(F.when(F.col("_within"), begins_within).otherwise(lasts)))

        first, last = F.least("_a", "_d"), F.greatest("_a", "_d")
        stored_first, stored_last = F.least("_sa", "_sd"), F.greatest("_sa", "_sd")
        c = in_blocks(c, blocks_of_day(first), blocks_of_interval(first, last))
        s = in_blocks(s, blocks_of_interval(stored_first, stored_last), blocks_of_day(stored_first))
        hits = c.join(s, ["_suite", "_within", "_block"], "inner").where(
            CLASH["closed"](F.col("_sa"), F.col("_sd"), F.col("_a"), F.col("_d"))
            & (F.col("_within") == (stored_first <= first))
        )
    return hits.groupBy("seq").agg(F.sum("_n").cast("bigint").alias("conflict_count"))


def booking_conflicts(batch: DataFrame, reservation: DataFrame, overlap: str = "endpoints") -> DataFrame:
    """Stored stays of the same room clashing with each readable request."""
    b = parsed_bookings(batch).where(
        F.col("suite_number").isNotNull() & F.col("arrival").isNotNull() & F.col("departure").isNotNull()
    )
    counts = conflict_counts(b, stay_intervals(reservation), overlap)
    return b.join(counts, "seq", "left").select(
        "seq", "suite_number", "arrival", "departure", F.coalesce("conflict_count", F.lit(0)).cast("bigint").alias("conflict_count")
    )


# ---------------------------------------------------------------------------------------
# Ordered admission


def with_islands(stays: DataFrame) -> DataFrame:
    """Number the islands of each room: runs of stays that share days with one another.
    Stays of different islands never meet, so each island is decided apart. A new island
    begins where the arrival lies past every departure so far."""
    w = Window.partitionBy("suite_number").orderBy("arrival", "departure")
    latest = F.max("departure").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("arrival") > latest, F.lit(True)).cast("int")
    return stays.withColumn("_begins", begins).withColumn("_island", F.sum("_begins").over(w)).drop("_begins")


class _TakenDays:
    """The days of one island that accepted stays cover, as separate stretches in order."""

    def __init__(self) -> None:
        self.starts: list[dt.date] = []
        self.ends: list[dt.date] = []

    def _covers(self, day: dt.date) -> bool:
        at = bisect.bisect_right(self.starts, day) - 1
        return at >= 0 and self.ends[at] >= day

    def take(self, arrival: dt.date, departure: dt.date, overlap: str) -> bool:
        """Accept the stay unless it clashes with an accepted one."""
        if self._covers(arrival) or self._covers(departure):
            return False
        first, last = bisect.bisect_left(self.starts, arrival), bisect.bisect_right(self.starts, departure)
        if first < last and overlap == "closed":
            return False
        # Under the standard rule a stay may enclose accepted ones; they become one stretch.
        self.starts[first:last], self.ends[first:last] = [arrival], [departure]
        return True


def admit(candidates: DataFrame, overlap: str = "endpoints") -> DataFrame:
    """First come, first served among ``candidates`` (seq, suite_number, arrival,
    departure, with arrival <= departure) in ascending seq: a request is refused when an
    earlier *accepted* request of the same room clashes with it. Refused requests block
    nothing. Returns (seq, accepted).

    Of all requests for the same room and dates only the earliest can be accepted, because
    whatever blocks it blocks the others too. One aggregate keeps these, so what is left of
    a room follows the calendar and not the number of requests. Each island of days is then
    walked once in seq order, with a sorted lookup of the days taken so far."""
    if overlap not in OVERLAP_RULES:
        raise ValueError(f"overlap must be one of {OVERLAP_RULES}")
    earliest = candidates.groupBy("suite_number", "arrival", "departure").agg(F.min("seq").alias("seq"))
    order = ["suite_number", "_island"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, taken = None, _TakenDays()
        for rows in batches:
            accepted = []
            for seq, room, island, arrival, departure in rows.itertuples(index=False):
                if (room, island) != current:
                    current, taken = (room, island), _TakenDays()
                if taken.take(arrival, departure, overlap):
                    accepted.append(seq)
            yield pd.DataFrame({"seq": pd.Series(accepted, dtype="int64")})

    accepted = (
        with_islands(earliest)
        .select("seq", *order, "arrival", "departure")
        .repartition(*order)
        .sortWithinPartitions(*order, "seq")
        .mapInPandas(walk, "seq bigint")
        .withColumn("accepted", F.lit(True))
    )
    return candidates.select("seq").join(accepted, "seq", "left").select("seq", F.coalesce("accepted", F.lit(False)).alias("accepted"))


def admit_bookings(batch: DataFrame, reservation: DataFrame, overlap: str = "endpoints") -> DataFrame:
    """Candidates are readable requests with a room and arrival before departure. A
    candidate clashing with a stored stay is refused outright; the rest are admitted in seq
    order against each other."""
    b = parsed_bookings(batch).where(
        F.col("suite_number").isNotNull()
        & F.col("arrival").isNotNull()
        & F.col("departure").isNotNull()
        & (F.col("arrival") < F.col("departure"))
    ).select("seq", "suite_number", "arrival", "departure")
    return admit_against(b, stay_intervals(reservation), overlap)


def admit_against(
    candidates: DataFrame, stays: DataFrame | None, overlap: str, stored_counts: DataFrame | None = None
) -> DataFrame:
    """(seq, suite_number, arrival, departure, accepted): stored clashes refuse, the rest
    are admitted in seq order."""
    from hostelry.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(candidates.sparkSession)
    counts = stored_counts if stored_counts is not None else conflict_counts(candidates, stays, overlap)
    flagged = candidates.join(counts.select("seq", "conflict_count"), "seq", "left").checkpoint()
    free = flagged.where(F.col("conflict_count").isNull()).select("seq", "suite_number", "arrival", "departure")
    verdict = admit(free, overlap)
    return flagged.join(verdict, "seq", "left").select(
        "seq", "suite_number", "arrival", "departure", F.coalesce("accepted", F.lit(False)).alias("accepted")
    )


# ---------------------------------------------------------------------------------------
# Service requests and dates


def requests_outside_stay(requests: DataFrame, reservation: DataFrame) -> DataFrame:
    """Requests (seq, service_request_date, reservation_id) dated before the arrival or
    after the departure of a known stay; both end days are inside the stay."""
    r = reservation.select(F.col("id").alias("_rid"), "arrival", "departure")
    joined = requests.join(r, requests["reservation_id"] == r["_rid"], "inner")
    outside = (F.col("service_request_date") < F.col("arrival")) | (F.col("service_request_date") > F.col("departure"))
    return joined.where(outside).drop("_rid")


def parsed_requests(batch: DataFrame) -> DataFrame:
    return batch.dropDuplicates(["seq"]).withColumn("service_request_date", parse_date_text("service_request_date"))


def incoming_requests_outside_stay(batch: DataFrame, reservation: DataFrame) -> DataFrame:
    q = parsed_requests(batch).where(F.col("service_request_date").isNotNull())
    return requests_outside_stay(q, reservation).select(
        "seq", "reservation_id", "service_request_date", "arrival", "departure"
    )


def stored_requests_outside_stay(service_request: DataFrame, reservation: DataFrame) -> DataFrame:
    return requests_outside_stay(service_request, reservation).select(
        "id", "reservation_id", "service_request_date", "arrival", "departure"
    )


def is_past(date_col: Column, as_of) -> Column:
    """A date taken at midnight lies before the moment ``as_of``."""
    return at_midnight(date_col) < as_of_literal(as_of)


def past_dated_bookings(batch: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    b = parsed_bookings(batch)
    past = F.coalesce(is_past(F.col("arrival"), as_of), F.lit(False)) | F.coalesce(
        is_past(F.col("departure"), as_of), F.lit(False)
    )
    return b.where(past).select("seq", "arrival", "departure")


# ---------------------------------------------------------------------------------------
# Double bookings already stored


def stored_double_bookings(reservation: DataFrame) -> DataFrame:
    """Stays sharing their room with another stay on overlapping dates, turnover day
    included, with the number of such stays and the nights they share.

    For well-formed stays (arrival <= departure) both numbers come from per-room running
    totals over the days on which stays start or end: the stays overlapping [a, d] are
    those starting on or before d minus those ending before a, and the shared nights are
    the integral of room occupancy over [a, d) minus the stay itself. No pair of stays is
    ever formed. Malformed stays (departure before arrival) are paired explicitly by a
    blocked join; there are few of them."""
    r = reservation.select("id", "suite_number", "arrival", "departure").where(
        F.col("suite_number").isNotNull() & F.col("arrival").isNotNull() & F.col("departure").isNotNull()
    )
    valid = r.where(F.col("arrival") <= F.col("departure"))
    events = (
        valid.select("suite_number", F.col("arrival").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("e"))
        .unionByName(valid.select("suite_number", F.col("departure").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e")))
        .groupBy("suite_number", "day")
        .agg(F.sum("s").alias("s"), F.sum("e").alias("e"))
    )
    upto = Window.partitionBy("suite_number").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("suite_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ordered = Window.partitionBy("suite_number").orderBy("day")
    events = (
        events.withColumn("starts_upto", F.sum("s").over(upto))
        .withColumn("ends_before", F.sum("e").over(upto) - F.col("e"))
        .withColumn("occ", F.col("starts_upto") - F.sum("e").over(upto))
        .withColumn("gap", F.datediff(F.lead("day").over(ordered), F.col("day")))
        .withColumn("piece", F.col("occ") * F.coalesce(F.col("gap"), F.lit(0)))
        .withColumn("nights_before", F.coalesce(F.sum("piece").over(before), F.lit(0)))
        .select("suite_number", "day", "starts_upto", "ends_before", "nights_before")
    )
    at_arrival = events.select(
        "suite_number", F.col("day").alias("arrival"), F.col("ends_before").alias("_eb"), F.col("nights_before").alias("_na")
    )
    at_departure = events.select(
        "suite_number", F.col("day").alias("departure"), F.col("starts_upto").alias("_su"), F.col("nights_before").alias("_nd")
    )
    stays = stay_intervals(valid).join(at_arrival, ["suite_number", "arrival"]).join(at_departure, ["suite_number", "departure"])
    stays = stays.select(
        "suite_number",
        "arrival",
        "departure",
        (F.col("_su") - F.col("_eb") - 1).alias("_overlaps"),
        (F.col("_nd") - F.col("_na") - F.datediff("departure", "arrival")).alias("_shared"),
    )
    regular = valid.join(stays, ["suite_number", "arrival", "departure"]).select(
        "id", "suite_number", F.col("_overlaps").alias("n"), F.col("_shared").alias("nights")
    )
    odd = _malformed_pairs(r)
    combined = regular.unionByName(odd).groupBy("id", "suite_number").agg(
        F.sum("n").cast("bigint").alias("overlapping_stays"), F.sum("nights").cast("bigint").alias("shared_nights")
    )
    return combined.where(F.col("overlapping_stays") > 0)


def _malformed_pairs(r: DataFrame) -> DataFrame:
    """Overlap contributions of pairs in which at least one stay ends before it starts."""
    bad = r.where(F.col("departure") < F.col("arrival"))
    x = bad.select(
        F.col("id").alias("_xid"), "suite_number", F.col("arrival").alias("_xa"), F.col("departure").alias("_xd")
    ).withColumn("_block", F.explode(span_blocks(F.col("_xa"), F.col("_xd"))))
    y = r.select(
        F.col("id").alias("_yid"), "suite_number", F.col("arrival").alias("_ya"), F.col("departure").alias("_yd")
    ).withColumn("_block", F.explode(span_blocks(F.col("_ya"), F.col("_yd"))))
    first_shared = F.greatest(block_of(F.least("_xa", "_xd")), block_of(F.least("_ya", "_yd")))
    pairs = x.join(y, ["suite_number", "_block"]).where(
        (F.col("_xid") != F.col("_yid"))
        & (F.col("_xa") <= F.col("_yd"))
        & (F.col("_ya") <= F.col("_xd"))
        & (F.col("_block") == first_shared)
    )
    shared = F.datediff(F.least("_xd", "_yd"), F.greatest("_xa", "_ya"))
    to_x = pairs.select(F.col("_xid").alias("id"), "suite_number", F.lit(1).alias("n"), shared.alias("nights"))
    to_y = pairs.where(F.col("_ya") <= F.col("_yd")).select(
        F.col("_yid").alias("id"), "suite_number", F.lit(1).alias("n"), shared.alias("nights")
    )
    return to_x.unionByName(to_y)


__all__ = [
    "BLOCK_DAYS",
    "CLASH_RULES",
    "admit",
    "admit_against",
    "admit_bookings",
    "booking_conflicts",
    "conflict_counts",
    "incoming_requests_outside_stay",
    "is_past",
    "parsed_bookings",
    "parsed_requests",
    "past_dated_bookings",
    "price_reservations",
    "requests_outside_stay",
    "stay_intervals",
    "stored_double_bookings",
    "stored_requests_outside_stay",
    "suite_rates",
    "with_islands",
]

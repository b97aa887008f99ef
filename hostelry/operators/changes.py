"""Stay changes taken one at a time: each sees the stays as all earlier changes left them.

Most changes can be decided without regard to their order. A change that clashes with a stay
that no change names is refused for good. The others are grouped: two belong together when
they name the same stay, or when stays that they name or make share days in one room. Groups
never meet, so each is walked apart, in seq order. A group holds only stays that changes name,
however many others the rooms have."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.functions import rule_list, violated
from hostelry.functions.components import connected_components
from hostelry.operators import bookings
from hostelry.schema import MONEY, PAYMENT_OPTIONS, Tables
from hostelry.session import ensure_checkpoint_dir

#: A stay's place: what the change of a stay replaces.
PLACE = ["suite_number", "arrival", "departure"]
MOVED_SCHEMA = "id bigint, seq bigint, suite_number int, arrival date, departure date, payment_option string, sum decimal(18,4)"


def _grouped(places: DataFrame) -> DataFrame:
    """``places`` (id and place) with the group that each belongs to."""
    # Equal places fall together, so a room's islands follow the calendar.
    islands = bookings.with_islands(places.select(*PLACE).distinct())
    placed = places.join(islands, PLACE)
    links = placed.select(
        F.concat(F.lit("stay "), "id").alias("a"), F.concat_ws(" ", F.lit("room"), "suite_number", "_island").alias("b")
    )
    groups = connected_components(links.distinct())
    stays = groups.where(F.col("node").startswith("stay ")).select(
        F.substring("node", 6, 20).cast("bigint").alias("id"), F.col("component").alias("_group")
    )
    return placed.drop("_island").join(stays, "id")


class _Occupancy:
    """How many stays of a room hold each day, as a binary indexed tree over the calendar:
    a stay is added and a day looked up in a few steps, however many stays the room has."""

    LAST = dt.date.max.toordinal() + 1

    def __init__(self) -> None:
        self.sums: defaultdict[int, int] = defaultdict(int)

    def _add(self, day: int, n: int) -> None:
        while day <= self.LAST:
            self.sums[day] += n
            day += day & -day

    def add(self, arrival: dt.date, departure: dt.date, n: int) -> None:
        first, last = arrival.toordinal(), departure.toordinal()
        if first <= last:  # a stay that ends before it begins holds no day
            self._add(first, n)
            self._add(last + 1, -n)

    def on(self, date: dt.date) -> int:
        day, total = date.toordinal(), 0
        while day:
            total += self.sums.get(day, 0)
            day &= day - 1
        return total


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accepted seqs. Rows come by group: first the stays as they are, then the changes."""
    group, place, rooms = None, {}, defaultdict(_Occupancy)
    for rows in batches:
        accepted = []
        for now, seq, stay, room, arrival, departure in rows.itertuples(index=False):
            if now != group:
                group, place, rooms = now, {}, defaultdict(_Occupancy)
            old = place.get(stay)
            if old:
                rooms[old[0]].add(*old[1:], -1)
            free = pd.isna(seq) or not (rooms[room].on(arrival) or rooms[room].on(departure))
            if free and not pd.isna(seq):
                accepted.append(int(seq))
            if free:
                place[stay] = room, arrival, departure
            if stay in place:
                rooms[place[stay][0]].add(*place[stay][1:], 1)
        yield pd.DataFrame({"seq": pd.Series(accepted, dtype="int64")})


def change_in_order(
    t: Tables, changes: DataFrame, as_of: str | dt.datetime, stays: DataFrame | None = None, moved: DataFrame | None = None
) -> DataFrame:
    """The outcome of every change (one row per seq), as if taken one at a time in seq order.

    ``moved`` (``MOVED_SCHEMA``, one row per stay) gives what earlier batches made of stays in
    ``t.reservation``, and ``stays`` that table's :func:`bookings.stay_intervals`, so that a
    caller running many small batches reduces it once."""
    spark = changes.sparkSession
    ensure_checkpoint_dir(spark)
    moved = moved if moved is not None else spark.createDataFrame([], MOVED_SCHEMA)
    stays = stays if stays is not None else bookings.stay_intervals(t.reservation)
    c = changes.dropDuplicates(["seq"]).select("seq", "reservation_id", *PLACE, "payment_option")
    # The stays that this batch or an earlier one names, where they were at first.
    named = c.select(F.col("reservation_id").alias("id")).unionByName(moved.select("id")).distinct()
    first = t.reservation.select("id", *PLACE).join(named, "id", "left_semi").checkpoint()
    rates = bookings.suite_rates(t)
    known = first.select(F.col("id").alias("_known"))
    c = c.join(known, c["reservation_id"] == known["_known"], "left").join(rates, c["suite_number"] == rates["_rate_suite"], "left")
    past = lambda day: F.coalesce(bookings.is_past(F.col(day), as_of), F.lit(False))
    flags = {
        "unknown_reservation": F.col("_known").isNull(),
        "domain": F.coalesce(~F.col("payment_option").isin(*PAYMENT_OPTIONS), F.lit(True)),
        "date_order": violated(F.col("arrival") < F.col("departure")),
        "unknown_suite": F.col("_rate_suite").isNull(),
        "unpriced": F.col("_rate_suite").isNotNull() & F.col("price").isNull(),
        "past_date": past("arrival") | past("departure"),
    }
    c = c.withColumn("_pre", rule_list(flags)).checkpoint()
    passing = c.where(F.col("_pre").isNull()).select("seq", F.col("reservation_id").alias("id"), *PLACE)

    later = moved.select("id", F.struct(*PLACE).alias("_moved"))
    now = first.join(later, "id", "left").select("id", *[F.coalesce(f"_moved.{p}", p).alias(p) for p in PLACE])
    movable = now.join(passing.select("id").distinct(), "id", "left_semi")
    # Stored stays, less those named at their first places, plus those that stand still now.
    counted = lambda rows, n: rows.select(*PLACE, F.lit(n).cast("bigint").alias("_n"))
    still = stays.select(*PLACE, "_n").unionByName(counted(first, -1)).unionByName(counted(now.join(movable, "id", "left_anti"), 1))
    refused = bookings.conflict_counts(passing, still).where("conflict_count > 0")
    open_changes = passing.join(refused, "seq", "left_anti").checkpoint()
    places = movable.withColumn("seq", F.lit(None).cast("bigint")).unionByName(open_changes)
    accepted = (
        _grouped(places)
        .select("_group", "seq", "id", *PLACE)
        .repartition("_group")
        .sortWithinPartitions("_group", F.asc_nulls_first("seq"))
        .mapInPandas(_walk, "seq bigint")
        .withColumn("_accepted", F.lit(True))
    )
    c = c.join(accepted, "seq", "left")
    c = c.withColumn("rules", F.when(F.col("_pre").isNull() & F.col("_accepted").isNull(), "conflict").otherwise(F.col("_pre")))
    nights = F.datediff("departure", "arrival").cast("decimal(10,0)")
    return c.select(
        "seq",
        F.col("rules").isNull().alias("accepted"),
        "rules",
        "reservation_id",
        *PLACE,
        "payment_option",
        F.when(F.col("rules").isNull(), (F.col("price") * nights).cast(MONEY)).alias("sum"),
    )


def latest_changes(moved: DataFrame, outcome: DataFrame) -> DataFrame:
    """``moved`` after the accepted changes of ``outcome``: the last one of each stay."""
    accepted = outcome.where("accepted").withColumnRenamed("reservation_id", "id").select(moved.columns)
    rest = [c for c in moved.columns if c not in ("id", "seq")]
    last = moved.unionByName(accepted).groupBy("id").agg(F.max(F.struct("seq", *rest)).alias("last"))
    return last.select("id", "last.*").select(moved.columns)

"""Free rooms: what can still be sold, alternatives for taken rooms, and new rooms for double
bookings.

A room's stays leave *free stretches* of days between them. A room is free for a stay if one of
its stretches holds all of the stay's days, so counting rooms becomes counting stretches, and
no request meets every room. Stretches and requests are reduced to different days per category;
what is left follows the rooms and the calendar, not the number of stays."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions.intervals import day_number
from hostelry.operators import bookings
from hostelry.schema import MONEY

#: Day numbers before and after any date.
FIRST_DAY, LAST_DAY = -(10**7), 10**7


def free_stretches(suite: DataFrame, taken: DataFrame) -> DataFrame:
    """``suite_type_id``, ``suite_number``, and ``lo`` and ``hi``, the first and last day number
    of every run of days that no stay in ``taken`` (suite_number, lo, hi) covers. Rooms without
    a category are left out."""
    rooms = suite.where("suite_type_id is not null").select("suite_number", "suite_type_id")
    spans = taken.where("lo <= hi").select("suite_number", "lo", "hi").distinct()
    # A room with no stay has one stretch; the last one of the others has no end either.
    ends = spans.select("suite_number", "lo", "hi").unionByName(
        rooms.select("suite_number", F.lit(LAST_DAY + 1).alias("lo"), F.lit(LAST_DAY + 1).alias("hi"))
    )
    before = Window.partitionBy("suite_number").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    gaps = ends.select(
        "suite_number", (F.coalesce(F.max("hi").over(before), F.lit(FIRST_DAY - 1)) + 1).alias("lo"), (F.col("lo") - 1).alias("hi")
    )
    return gaps.where("lo <= hi").join(rooms, "suite_number").select("suite_type_id", "suite_number", "lo", "hi")


def _count_stretches(wanted: pd.DataFrame, free: pd.DataFrame) -> pd.DataFrame:
    """For each wanted (lo, hi) of one category: how many stretches hold it, and a room."""
    starts, ends = np.unique(wanted["lo"]), np.unique(wanted["hi"])
    first, last = np.searchsorted(starts, free["lo"]), np.searchsorted(ends, free["hi"], "right") - 1
    useful = (first < len(starts)) & (last >= 0)
    held = np.zeros((len(starts), len(ends)), np.int32)
    np.add.at(held, (first[useful], last[useful]), free["rooms"].to_numpy()[useful])
    held = held.cumsum(axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1]
    found = held[np.searchsorted(starts, wanted["lo"]), np.searchsorted(ends, wanted["hi"])]
    # Of the stretches that have begun, the one that ends last holds the stay if any does.
    free = free.sort_values("lo", kind="stable")
    room = np.append(free["suite_number"].to_numpy(), 0)
    begun, furthest = free["lo"].to_numpy(), np.maximum.accumulate(free["hi"].to_numpy())
    best = np.searchsorted(furthest, furthest)  # where the furthest end so far was first reached
    at = np.searchsorted(begun, wanted["lo"], "right") - 1
    offered = room[np.append(best, len(free))[at]]  # before the first stretch begins, at is -1
    out = wanted[["suite_type_id", "lo", "hi"]].assign(free_suites=found.astype("int64"))
    return out.assign(offered_suite=pd.Series(offered, wanted.index, "Int32").where(found > 0))


def alternative_suites(batch: DataFrame, reservation: DataFrame, suite: DataFrame) -> DataFrame:
    """For every readable booking request whose room is taken on any of its days, turnover days
    included: the number of rooms of the same category that are free, and one of them."""
    requests = bookings.parsed_bookings(batch).where("suite_number is not null and arrival < departure")
    requests = requests.select("seq", "suite_number", "arrival", "departure")
    stays = bookings.stay_intervals(reservation)
    taken = requests.join(bookings.conflict_counts(requests, stays, "closed").select("seq"), "seq", "left_semi")
    taken = taken.withColumn("lo", day_number(F.col("arrival"))).withColumn("hi", day_number(F.col("departure")))
    taken = taken.join(suite.select("suite_number", "suite_type_id"), "suite_number", "left")
    days = stays.select("suite_number", day_number(F.col("arrival")).alias("lo"), day_number(F.col("departure")).alias("hi"))
    free = free_stretches(suite, days).groupBy("suite_type_id", "lo", "hi").agg(
        F.count("*").cast("int").alias("rooms"), F.min("suite_number").alias("suite_number")
    )
    wanted = taken.where("suite_type_id is not null").select("suite_type_id", "lo", "hi").distinct()
    found = (
        wanted.groupBy("suite_type_id")
        .cogroup(free.groupBy("suite_type_id"))
        .applyInPandas(_count_stretches, "suite_type_id bigint, lo int, hi int, free_suites bigint, offered_suite int")
    )
    return taken.join(found, ["suite_type_id", "lo", "hi"], "left").select(
        "seq", "suite_number", "arrival", "departure", F.coalesce("free_suites", F.lit(0)).cast("bigint").alias("free_suites"), "offered_suite"
    )


def _place(displaced: pd.DataFrame, free: pd.DataFrame) -> pd.DataFrame:
    """A free room for each displaced stay of one category in turn, where there is one."""
    out = displaced[["id"]].assign(new_suite_number=pd.array([None] * len(displaced), "Int32"))
    if not len(displaced) or not len(free):
        return out
    # Days between two neighbouring cuts are free or taken together.
    cuts = np.unique(np.concatenate([displaced["lo"], displaced["hi"] + 1]))
    rooms, row = np.unique(free["suite_number"], return_inverse=True)
    taken = np.ones((len(rooms), len(cuts)), bool)
    begins, ends = np.searchsorted(cuts, free["lo"]), np.searchsorted(cuts, free["hi"] + 1, "right") - 1
    for room, begin, end in zip(row, begins, ends):
        taken[room, begin : max(end, begin)] = False
    displaced = displaced.sort_values("id")
    new = []
    for begin, end in zip(np.searchsorted(cuts, displaced["lo"]), np.searchsorted(cuts, displaced["hi"] + 1)):
        room = int(taken[:, begin:end].any(axis=1).argmin())
        if taken[room, begin:end].any():
            new.append(None)
        else:
            taken[room, begin:end] = True
            new.append(int(rooms[room]))
    return displaced[["id"]].assign(new_suite_number=pd.array(new, "Int32"))


def relocate_double_bookings(reservation: DataFrame, suite: DataFrame) -> DataFrame:
    """Stays that share a night and a room with a smaller id that keeps the room, each with a
    room of the same category that is free on all its nights after all moves, or NULL when
    there is none. Turnover days clash with nothing."""
    r = reservation.where("suite_number is not null and arrival < departure").select("id", "suite_number", "arrival", "departure")
    # Sharing a night is sharing a day once the day of departure is left out.
    nights = r.select(F.col("id").alias("seq"), "suite_number", "arrival", F.date_sub("departure", 1).alias("departure"))
    kept = bookings.admit(nights, "closed").where("accepted").select(F.col("seq").alias("id"))
    span = [day_number(F.col("arrival")).alias("lo"), (day_number(F.col("departure")) - 1).alias("hi")]
    free = free_stretches(suite, r.join(kept, "id", "left_semi").select("suite_number", *span))
    displaced = r.join(kept, "id", "left_anti")
    rooms = suite.where("suite_type_id is not null").select("suite_number", "suite_type_id")
    sizes = rooms.groupBy("suite_type_id").agg(F.count("*").alias("rooms"))
    # A category cannot take more stays of the same nights than it has rooms.
    same = F.row_number().over(Window.partitionBy("suite_type_id", "arrival", "departure").orderBy("id"))
    asking = displaced.join(rooms, "suite_number").withColumn("same", same).join(sizes, "suite_type_id").where("same <= rooms")
    placed = (
        asking.select("suite_type_id", "id", *span)
        .groupBy("suite_type_id")
        .cogroup(free.groupBy("suite_type_id"))
        .applyInPandas(_place, "id bigint, new_suite_number int")
    )
    return displaced.join(placed, "id", "left").select("id", "suite_number", "arrival", "departure", "new_suite_number")


def stay_availability(
    suite_type: DataFrame, suite: DataFrame, reservation: DataFrame, first_day: dt.date, days: int = 365, max_nights: int = 14
) -> DataFrame:
    """For each category, arrival day and length of stay: the rooms that are free throughout,
    turnover days included, and the price. What cannot be sold is listed with no free room."""
    first = (first_day - dt.date(1970, 1, 1)).days
    last = first + days - 1
    day = {c: day_number(F.col(c)) for c in ("arrival", "departure")}
    near = reservation.where("arrival < departure").where((day["departure"] >= first) & (day["arrival"] <= last + max_nights))
    free = free_stretches(suite, near.select("suite_number", day["arrival"].alias("lo"), day["departure"].alias("hi")))
    # A stretch allows a stay from each of its days but the last to any later one.
    spans = free.select("suite_type_id", F.greatest("lo", F.lit(first)).alias("lo"), F.least("hi", F.lit(last + max_nights)).alias("hi"))
    spans = spans.where((F.col("lo") < F.col("hi")) & (F.col("lo") <= last)).groupBy("suite_type_id", "lo", "hi").agg(F.count("*").alias("rooms"))
    starts = spans.withColumn("day", F.explode(F.sequence("lo", F.least(F.col("hi") - 1, F.lit(last)))))
    longest = starts.groupBy("suite_type_id", "day", F.least(F.col("hi") - F.col("day"), F.lit(max_nights)).alias("longest"))
    free_rooms = (
        longest.agg(F.sum("rooms").alias("rooms"))
        .select("suite_type_id", "day", "rooms", F.explode(F.sequence(F.lit(1), F.col("longest"))).alias("nights"))
        .groupBy("suite_type_id", "day", "nights")
        .agg(F.sum("rooms").alias("free_suites"))
    )
    every = suite_type.select(F.col("id").alias("suite_type_id"), "price", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    every = every.withColumn("nights", F.explode(F.sequence(F.lit(1), F.lit(max_nights))))
    return every.join(free_rooms, ["suite_type_id", "day", "nights"], "left").select(
        "suite_type_id",
        F.date_from_unix_date("day").alias("arrival"),
        "nights",
        F.coalesce("free_suites", F.lit(0)).cast("bigint").alias("free_suites"),
        (F.col("price") * F.col("nights")).cast(MONEY).alias("sum"),
    )

"""A uniform shuffle of rows into shards whose row counts differ by one at most.

Rows lie in partitions by the hash of their key. A communication matrix says how many rows
each partition sends to each shard; drawing it from the hypergeometric distribution gives the
counts that a uniform shuffle would. Each partition permutes its rows, deals them out by its
line of the matrix, and each shard permutes what it has received.

Only row counts pass through the driver. Shards are numbered in slices, so no task holds a
whole shard. The result depends on the keys, the seed and the number of partitions only."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, by inversion outwards from the likeliest count."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    top = math.exp(choose(good, mode) + choose(bad, drawn - mode) - choose(total, drawn))
    left = rng.random() - top
    down, up, below, above = mode, mode, top, top
    while left > 0 and (down > low or up < high):
        if up < high:
            above *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= above
            if left <= 0:
                return up
        if down > low:
            below *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= below
            if left <= 0:
                return down
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each partition with so many rows, how many go to each shard."""
    rng, total = random.Random(seed), sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        line, left = [], sum(room)
        for s in range(shards):
            left -= room[s]
            sent = hypergeometric(rng, room[s], left, n)
            line.append(sent)
            n -= sent
        room = [r - sent for r, sent in zip(room, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, key: str = "doc_id", seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, a row's place in its shard without gaps.
    Columns of these names are replaced. ``partitions`` defaults to four times the session's
    shuffle partitions. ``key`` should be unique; rows that repeat it are still all placed."""
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    count = partitions or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, math.ceil(count / shards))
    drawn = lambda purpose: F.xxhash64(F.lit(f"{purpose} {seed}"), F.col(key))

    def dealt(columns: DataFrame, ends: DataFrame) -> DataFrame:
        """Permute each partition and deal its rows out by its line of the matrix."""
        local = Window.partitionBy("from").orderBy("first")
        placed = columns.withColumn("from", F.pmod(drawn("partition"), F.lit(count)).cast("int")).withColumn("first", drawn("deal"))
        return (
            placed.withColumn("rank", F.row_number().over(local) - 1)
            .join(ends, "from")
            .withColumn("shard", F.size(F.filter("ends", lambda e: e <= F.col("rank"))))
            .withColumn("second", drawn("slot"))
            .withColumn("slice", F.pmod(F.col("second"), F.lit(slices)).cast("int"))
        )

    rows = docs.groupBy(F.pmod(drawn("partition"), F.lit(count)).cast("int").alias("from")).count().collect()
    rows = sorted((r["from"], r["count"]) for r in rows)
    matrix = communication_matrix([n for _, n in rows], shards, seed)
    lines = [{"from": p, "ends": [sum(line[: s + 1]) for s in range(shards - 1)]} for (p, _), line in zip(rows, matrix)]
    ends = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(lines)), "array<struct<from: int, ends: array<bigint>>>")))

    wrapped = docs.select(key, F.struct("*").alias("row"))
    sizes = dealt(docs.select(key), ends).groupBy("shard", "slice").count()
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "slice").orderBy("second")
    return (
        dealt(wrapped, ends)
        .withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "slice"])
        .select("row.*", "shard", (F.col("place") + F.col("offset")).cast("bigint").alias("slot"))
    )

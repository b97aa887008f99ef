"""Parallel admission equals a plain sequential first-come-first-served walk, whatever
the partitioning, and the rounds settle."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostelry.functions.intervals import blocks_of_interval
from hostelry.operators import bookings
from tests.helpers import d


def sequential(rows, overlap):
    taken = {}
    verdict = {}
    for seq, suite, a, b in sorted(rows):
        clash = False
        for sa, sd in taken.get(suite, []):
            if overlap == "endpoints":
                clash = sa <= a <= sd or sa <= b <= sd
            else:
                clash = a <= sd and b >= sa
            if clash:
                break
        verdict[seq] = not clash
        if not clash:
            taken.setdefault(suite, []).append((a, b))
    return verdict


stays = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 40), st.integers(1, 6)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(rows=stays, overlap=st.sampled_from(["endpoints", "closed"]), seed=st.integers(0, 10**6))
def test_rounds_match_sequential_walk(spark, rows, overlap, seed):
    seqs = random.Random(seed).sample(range(1, 10**6), len(rows))
    data = [
        (s, 1000 + r, d(1) + dt.timedelta(days=a), d(1) + dt.timedelta(days=a + n)) for s, (r, a, n) in zip(seqs, rows)
    ]
    df = spark.createDataFrame(data, "seq long, suite_number int, arrival date, departure date").repartition(3)
    got = {r.seq: r.accepted for r in bookings.admit(df, overlap).collect()}
    assert got == sequential(data, overlap)


@pytest.mark.parametrize("overlap", ["endpoints", "closed"])
def test_long_chain_falls_back_to_the_walk(spark, overlap):
    # A chain where each request clashes only with the previous one, in seq order.
    data = [(i, 1001, d(1) + dt.timedelta(days=2 * i), d(1) + dt.timedelta(days=2 * i + 2)) for i in range(12)]
    df = spark.createDataFrame(data, "seq long, suite_number int, arrival date, departure date")
    got = {r.seq: r.accepted for r in bookings.admit(df, overlap).collect()}
    assert got == sequential(data, overlap)


def test_one_hot_room_matches_the_walk(spark):
    # Two thousand made-up requests for one room in random order.
    rng = random.Random(7)
    seqs = rng.sample(range(1, 100_000), 2000)
    data = []
    for s in seqs:
        a = rng.randrange(0, 400)
        data.append((s, 1001, d(1) + dt.timedelta(days=a), d(1) + dt.timedelta(days=a + rng.randrange(1, 8))))
    df = spark.createDataFrame(data, "seq long, suite_number int, arrival date, departure date")
    for overlap in ("endpoints", "closed"):
        got = {r.seq: r.accepted for r in bookings.admit(df, overlap).collect()}
        assert got == sequential(data, overlap)


@pytest.mark.parametrize("overlap", ["endpoints", "closed"])
def test_walk_after_the_rounds_splits_rooms_into_islands(spark, overlap):
    # Two separate chains in one room, forced past the rounds into the walk.
    data = [(i, 1001, d(1) + dt.timedelta(days=2 * i), d(1) + dt.timedelta(days=2 * i + 2)) for i in range(8)]
    data += [(100 + i, 1001, d(1) + dt.timedelta(days=200 + 2 * i), d(1) + dt.timedelta(days=202 + 2 * i)) for i in range(8)]
    df = spark.createDataFrame(data, "seq long, suite_number int, arrival date, departure date")
    islands = {r.seq: r._island for r in bookings.with_islands(df).collect()}
    assert len(set(islands.values())) == 2
    got = {r.seq: r.accepted for r in bookings.admit(df, overlap).collect()}
    assert got == sequential(data, overlap)


def test_a_stay_without_an_end_in_sight_costs_one_row(spark):
    rows = [(1, 7, dt.date(2024, 1, 5), dt.date(9999, 12, 31)), (2, 7, dt.date(2030, 1, 1), dt.date(2030, 1, 3)), (3, 7, dt.date(2024, 1, 1), dt.date(2024, 1, 4))]
    df = spark.createDataFrame(rows, "seq long, suite_number int, arrival date, departure date")
    for overlap in bookings.OVERLAP_RULES:
        assert {r.seq: r.accepted for r in bookings.admit(df, overlap).collect()} == {1: True, 2: False, 3: True}


@pytest.mark.parametrize("overlap", ["endpoints", "closed"])
def test_clashes_of_short_endless_and_reversed_stays(spark, overlap):
    # Made-up stays from one night to eight thousand years, some with the dates swapped.
    rng = random.Random(9)

    def stay():
        arrival = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(3000))
        nights = rng.choice([0, 1, 5, 31, 32, 33, 400, 1023, 1024, 1025, 5000])
        departure = dt.date(9999, 12, 31) if rng.random() < 0.05 else arrival + dt.timedelta(days=nights)
        return (departure, arrival) if rng.random() < 0.05 else (arrival, departure)

    asked = [(i, 7 + i % 2, *stay()) for i in range(300)]
    stored = [(7 + i % 2, *stay(), 1 + i % 3) for i in range(300)]
    candidates = spark.createDataFrame(asked, "seq long, suite_number int, arrival date, departure date")
    stays = spark.createDataFrame(stored, "suite_number int, arrival date, departure date, _n long")

    def clash(sa, sd, a, b):
        return (sa <= a <= sd or sa <= b <= sd) if overlap == "endpoints" else (a <= sd and b >= sa)

    expected = {i: sum(n for r, sa, sd, n in stored if r == room and clash(sa, sd, a, b)) for i, room, a, b in asked}
    found = {r.seq: r.conflict_count for r in bookings.conflict_counts(candidates, stays, overlap).collect()}
    assert found == {i: n for i, n in expected.items() if n}


def test_a_stored_stay_is_looked_for_in_two_blocks_at_most(spark):
    rows = [(dt.date(2024, 1, 5), dt.date(9999, 12, 31)), (dt.date(2024, 1, 5), dt.date(2024, 2, 5)), (dt.date(1, 1, 1), dt.date(2024, 1, 1))]
    stays = spark.createDataFrame(rows, "a date, d date")
    assert all(r.n <= 2 for r in stays.select(F.size(blocks_of_interval(F.col("a"), F.col("d"))).alias("n")).collect())

"""Sketch-based reports stay within their stated accuracy of the exact answers."""

import math

import pytest

from hostelry.plans import reports
from tests.conftest import data_root, duck_rows

EXACT = """
SELECT y.id, count(*) AS stays, count(DISTINCT r.client_passport) AS guests,
  list(CAST(r.departure - r.arrival AS INTEGER) ORDER BY r.departure - r.arrival) AS nights
FROM reservation r JOIN suite s ON s.suite_number = r.suite_number JOIN suite_type y ON y.id = s.suite_type_id
GROUP BY y.id
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_guests_within_five_percent(spark, sf):
    root = data_root(sf)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(EXACT, root)}
    got = {r.suite_type_id: r for r in reports.approx_distinct_guests_per_suite_type(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (stays, guests) in exact.items():
        assert got[key].stays == stays
        assert abs(got[key].approx_guests - guests) <= 0.05 * guests


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_night_quantiles_within_one_percent_of_rank(spark, sf):
    root = data_root(sf)
    exact = {r[0]: (r[1], r[3]) for r in duck_rows(EXACT, root)}
    got = {r.suite_type_id: r for r in reports.approx_nights_quantiles(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (n, nights) in exact.items():
        assert got[key].stays == n
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            positions = [i + 1 for i, v in enumerate(nights) if v == value]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1e-9, (key, q, value)
            assert not math.isnan(value)

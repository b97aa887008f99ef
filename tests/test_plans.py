"""Physical plans: no Cartesian product, nested-loop joins only against bounded pattern
lists, column pruning and partial aggregation where a fact meets a dimension."""

import contextlib
import io

import pytest

from hostelry.plans import bookings, catalog, reports
from tests.conftest import data_root

PATTERN_JOINS = {"count_suites_of_type"}
READ_ONLY = [
    n
    for n, f in catalog.JOBS.items()
    if f.__module__ in ("hostelry.plans.reports", "hostelry.plans.quality", "hostelry.plans.bookings")
    and n not in ("admit_bookings", "admit_bookings_closed", "audit_stored_tables")
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_cartesian_product(spark, name):
    text = plan_text(catalog.JOBS[name](spark, data_root("sf0.001")))
    assert "CartesianProduct" not in text
    if name not in PATTERN_JOINS:
        assert "BroadcastNestedLoopJoin" not in text


def test_reservations_are_counted_before_the_joins(spark):
    text = plan_text(reports.reservations_per_suite(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<client_passport:string,suite_number:int>" in text
    first_join = text.index("BroadcastHashJoin")
    assert text.index("Exchange", first_join) > first_join  # the shuffle sits below the joins
    assert text.count("HashAggregate") >= 4


def test_conflicts_join_on_room_and_block(spark):
    text = plan_text(bookings.booking_conflicts(spark, data_root("sf0.001")))
    assert "_block" in text and "CartesianProduct" not in text

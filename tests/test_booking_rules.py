"""Availability, admission order, pricing and dates on hand-made stays."""

import datetime as dt
from decimal import Decimal

import pytest

from hostelry.operators import bookings, ingest, reports
from tests.helpers import booking, d, frame, hotel, stay

# New stays against a stored stay from day 10 to day 15 of the same room.
OVERLAP_CASES = [
    ((5, 9), True, True),
    ((5, 10), False, False),
    ((8, 12), False, False),
    ((10, 15), False, False),
    ((11, 14), False, False),
    ((8, 18), True, False),
    ((15, 18), False, False),
    ((16, 18), True, True),
]


@pytest.mark.parametrize("overlap", ["endpoints", "closed"])
def test_overlap_truth_table(spark, overlap):
    t = hotel(spark, stays=[stay(1, d(10), d(15))])
    batch = frame(spark, "booking_batch", [booking(i, d(a), d(b)) for i, ((a, b), _, _) in enumerate(OVERLAP_CASES)])
    want = {i: (e if overlap == "endpoints" else c) for i, (_, e, c) in enumerate(OVERLAP_CASES)}
    counts = {r.seq: r.conflict_count for r in bookings.booking_conflicts(batch, t.reservation, overlap).collect()}
    assert counts == {i: 0 if ok else 1 for i, ok in want.items()}
    # Each request alone against the stored stay, so requests do not block each other.
    for i, ((a, b), _, _) in enumerate(OVERLAP_CASES):
        one = frame(spark, "booking_batch", [booking(i, d(a), d(b))])
        assert bookings.admit_bookings(one, t.reservation, overlap).first().accepted == want[i]


def test_refused_requests_block_nothing(spark):
    t = hotel(spark)
    batch = frame(spark, "booking_batch", [booking(1, d(1), d(5)), booking(2, d(4), d(9)), booking(3, d(8), d(12))])
    got = {r.seq: r.accepted for r in bookings.admit_bookings(batch, t.reservation).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_invalid_row_does_not_block_a_valid_one(spark):
    t = hotel(spark)
    batch = frame(spark, "booking_batch", [booking(1, d(1), d(5), pay="WIRE"), booking(2, d(1), d(5))])
    out = {r.seq: r for r in ingest.ingest_reservations(t, batch).collect()}
    assert out[1].rules == "domain" and not out[1].accepted
    assert out[2].accepted and out[2].id == 1 and out[2].sum == Decimal("400.0000")


def test_pricing_and_ids(spark):
    t = hotel(spark, stays=[stay(41, d(1, 6), d(3, 6))])
    batch = frame(
        spark,
        "booking_batch",
        [
            booking(1, "2030-12-01", "14.12.2030"),
            booking(2, "2030-12-01", "2030-12-14"),
            booking(3, d(1), d(2), suite=1002),
            booking(4, d(1), d(2), suite=1000),
            booking(5, " 1.2.2030 ", "2030-02-31", guest=""),
        ],
    )
    out = {r.seq: r for r in ingest.ingest_reservations(t, batch).collect()}
    assert out[1].accepted and out[1].id == 42 and out[1].sum == Decimal("1300.0000")
    assert out[2].rules == "conflict"
    assert out[3].accepted and out[3].id == 43  # an unavailable room can still be booked
    assert out[4].rules == "unknown_suite"
    assert out[5].rules == "date_format,not_null" and out[5].arrival == d(1, 2)


def test_past_dates_depend_on_time_of_day(spark):
    batch = frame(spark, "booking_batch", [booking(1, d(12), d(15))])
    at_nine = bookings.past_dated_bookings(batch, dt.datetime(2030, 1, 12, 9, 0))
    at_midnight = bookings.past_dated_bookings(batch, dt.datetime(2030, 1, 12, 0, 0))
    assert at_nine.count() == 1 and at_midnight.count() == 0


def test_status_sentence(spark):
    t = hotel(spark, stays=[stay(1, d(10), d(15))])
    plain = reports.arrival_status(t, dt.datetime(2030, 1, 12, 12, 0)).first().status
    fixed = reports.arrival_status(t, dt.datetime(2030, 1, 12, 12, 0), corrected=True).first().status
    assert plain == "Ann Testalready arrived in the past"
    assert fixed == "Ann Test is currently in the hotel"


def test_booked_amount_and_current_total(spark):
    t = hotel(spark, stays=[stay(1, d(10), d(12), amount="200")])
    t = t.replace(suite_type=frame(spark, "suite_type", [(1, "Test Room", 2, Decimal("120.0000"))]))
    from hostelry.operators import views

    row = views.reservation_total_view(t).first()
    assert row.total_price == Decimal("240.00")
    assert views.reservation_suite_view(t).first().sum == Decimal("200.0000")


def test_double_bookings_including_malformed_stays(spark):
    stays = [
        stay(1, d(1), d(5)),
        stay(2, d(5), d(8)),
        stay(3, d(3), d(10)),
        stay(4, d(20), d(22)),
        stay(5, d(9), d(7)),  # departure before arrival
    ]
    t = hotel(spark, stays=stays)
    got = {r.id: (r.overlapping_stays, r.shared_nights) for r in bookings.stored_double_bookings(t.reservation).collect()}
    rows = [(s[0], s[3], s[4]) for s in stays]
    want = {}
    for a, aa, ad in rows:
        n = nights = 0
        for b, ba, bd in rows:
            if a != b and aa <= bd and ba <= ad:
                n += 1
                nights += (min(ad, bd) - max(aa, ba)).days
        if n:
            want[a] = (n, nights)
    assert got == want

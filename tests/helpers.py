"""Small hand-made tables for edge-case tests. All names, passports and contacts here are
made up for the tests."""

import datetime as dt
from decimal import Decimal

from hostelry.schema import SCHEMAS, STORED_TABLES, Tables


def d(day: int, month: int = 1, year: int = 2030) -> dt.date:
    return dt.date(year, month, day)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def tables(spark, **rows) -> Tables:
    return Tables(**{name: frame(spark, name, rows.get(name, [])) for name in STORED_TABLES})


def hotel(spark, stays=(), **extra) -> Tables:
    """One category (rate 100) with a layout, rooms 1001 and 1002, two guests."""
    base = dict(
        suite_type=[(1, "Test Room", 2, Decimal("100.0000"))],
        suite_type_spec=[(1, "ROOM", 2, 1)],
        suite=[(1001, 1, 1), (1002, 1, 0)],
        client=[
            ("T001", "Ann", "Test", d(1, 1, 1980), "1 Test Street", "2 Test Street", "+100", "ann@example.com", None),
            ("T002", "Bob", "Test", d(1, 1, 1981), "1 Test Street", "2 Test Street", "+200", "bob@example.com", None),
        ],
        reservation=list(stays),
    )
    base.update(extra)
    return tables(spark, **base)


def stay(rid, arrival, departure, suite=1001, guest="T001", pay="CASH", amount="0"):
    return (rid, guest, suite, arrival, departure, pay, Decimal(amount))


def booking(seq, arrival, departure, suite=1001, guest="T001", pay="CASH"):
    text = lambda x: x.isoformat() if isinstance(x, dt.date) else x
    return (seq, dt.datetime(2029, 1, 1), guest, suite, text(arrival), text(departure), pay)

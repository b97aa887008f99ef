"""Cleaning the stored tables and erasing past guests."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from hostelry.operators import quality, upkeep as operators
from hostelry.plans import upkeep
from hostelry.schema import STORED_TABLES
from hostelry.sources import load_tables, read_table, table_path, write_table
from tests.conftest import data_root
from tests.helpers import d, hotel, stay


def _stored(tables, root):
    for name in STORED_TABLES:
        write_table(tables.get(name), table_path(root, name))
    return root


def test_rows_go_with_what_they_depend_on(spark, tmp_path):
    """Made-up rows: room 999 is out of range, category 3 repeats a name, category 9 is unknown."""
    money = Decimal("100.0000")
    t = hotel(
        spark,
        suite_type=[(1, "Test Room", 2, money), (2, "Other Room", 2, money), (3, "Test Room", 2, money)],
        suite_type_spec=[(1, "ROOM", 2, 1), (3, "ROOM", 1, 1)],
        suite=[(1001, 1, 1), (1002, 9, 0), (1003, 3, 1), (999, 9, 1), (1004, None, 1)],
        stays=[stay(1, d(1), d(5)), stay(2, d(1), d(5), suite=999), stay(3, d(5), d(1)), stay(4, d(7), d(9), suite=1002)],
        service=[(1, "Test Spa", money, 1)],
        service_request=[(1, d(2), 1, 1), (2, d(2), 1, 2), (3, d(8), 1, 1), (4, d(8), 1, 4)],
    )
    out = str(tmp_path / "out")
    found = upkeep.clean_stored_tables(spark, _stored(t, str(tmp_path / "in")), out).collect()
    assert sorted(tuple(r) for r in found) == [
        ("reservation", "2", "foreign_key:suite_number", "removed"),
        ("reservation", "3", "consistency:arrival", "removed"),
        ("service_request", "2", "foreign_key:reservation_id", "removed"),
        ("service_request", "3", "outside_stay", "removed"),
        ("suite", "1002", "foreign_key:suite_type_id", "unlinked"),
        ("suite", "1003", "foreign_key:suite_type_id", "unlinked"),
        ("suite", "999", "foreign_key:suite_type_id", "removed"),
        ("suite", "999", "range:suite_number", "removed"),
        ("suite_type", "3", "unique:name", "removed"),
        ("suite_type_spec", "3", "foreign_key:suite_type_id", "removed"),
    ]
    assert {tuple(r)[:2] for r in read_table(spark, out, "suite").collect()} == {(1001, 1), (1002, None), (1003, None), (1004, None)}
    (room,) = spark.read.parquet(f"{out}/quarantine/suite").collect()
    assert (room.suite_number, room.suite_type_id, room.rules) == (999, 9, "foreign_key:suite_type_id,range:suite_number")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_cleaned_tables_keep_every_rule_and_no_row_is_lost(spark, tmp_path, sf):
    out = str(tmp_path / "out")
    assert upkeep.clean_stored_tables(spark, data_root(sf), out).count() > 0
    assert quality.audit_stored_tables({n: read_table(spark, out, n) for n in STORED_TABLES}).count() == 0
    for name in STORED_TABLES:
        both = read_table(spark, out, name).count() + spark.read.parquet(f"{out}/quarantine/{name}").count()
        assert both == read_table(spark, data_root(sf), name).count()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_erased_guests_can_be_counted_but_not_named(spark, tmp_path, sf):
    out, cutoff = str(tmp_path / "out"), dt.date(2024, 1, 1)
    before = load_tables(spark, data_root(sf))
    result = upkeep.erase_past_guests(spark, data_root(sf), cutoff, out).collect()
    stays, guests = before.reservation.collect(), before.client.collect()
    recent = {r.client_passport for r in stays if r.departure and r.departure >= cutoff}
    recent |= {g.passport_number for g in guests if g.registration_date and g.registration_date.date() >= cutoff}
    stored = {r.client_passport for r in stays} | {g.passport_number for g in guests}

    old = {r.id: r.client_passport for r in stays}
    names = defaultdict(set)
    for r in result:
        passport = old[r.id]
        assert r.erased == (passport is not None and passport not in recent)
        assert r.client_passport == passport or r.erased
        names[passport].add(r.client_passport)
        if r.erased:
            assert len(r.client_passport.encode()) <= 16 and r.client_passport not in stored
    assert any(r.erased for r in result) and len(result) == len(stays)
    assert all(len(n) == 1 for n in names.values()) and len(set.union(*names.values())) == len(names)

    written = read_table(spark, out, "reservation").collect()
    assert Counter(tuple(r)[2:] for r in written) == Counter(tuple(r)[2:] for r in stays)
    assert Counter((r.id, r.client_passport) for r in written) == Counter((r.id, r.client_passport) for r in result)
    client = read_table(spark, out, "client")
    after = client.collect()
    assert len(after) == len(guests)
    gone = [g for g in after if g.passport_number not in stored]
    assert len({tuple(g)[1:8] for g in gone}) == 1 and len(gone) == sum(g.passport_number not in recent | {None} for g in guests)
    names_of_stays = {r.client_passport for r in result if r.erased}
    known = {g.passport_number for g in guests}
    assert {n for p, (n,) in names.items() if p in known and n in names_of_stays} <= {g.passport_number for g in gone}
    erased = client.where(client.email == operators.ERASED_GUEST["email"])
    assert quality.violations(erased, "client", quality.row_rule_flags("client", erased)).count() == 0


def test_the_key_stays_out_of_plans(spark, monkeypatch):
    secret = b"made-up key of this test 0123456"
    monkeypatch.setattr(operators.secrets, "token_bytes", lambda n: secret)
    t = hotel(spark, stays=[stay(1, d(1, 1, 2020), d(2, 1, 2020))])
    _, stays = operators.erase_past_guests(t.client, t.reservation, dt.date(2024, 1, 1), operators.secret_key(spark))
    assert stays.first().erased
    plan = stays._jdf.queryExecution().toString().upper()
    assert secret.hex().upper() not in plan and secret.decode().upper() not in plan

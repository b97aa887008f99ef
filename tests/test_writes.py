"""Jobs that write: appended rows, quarantines, snapshots, layouts and schema checks."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hostelry.operators import ingest as rules
from hostelry.plans import ingest, nightly
from hostelry.schema import FEEDS, STORED_TABLES
from hostelry.sources import SchemaMismatch, read_table, table_path
from tests.conftest import data_root, rows_of
from tests.helpers import booking, d, frame, hotel, stay


def fresh():
    return tempfile.mkdtemp(prefix="hostelry-write-")


def test_booking_ingest_appends_and_quarantines(spark):
    root, out = data_root("sf0.01"), fresh()
    outcome = ingest.ingest_bookings(spark, root, warehouse=out)
    appended = spark.read.parquet(table_path(out, "reservation"))
    quarantined = spark.read.parquet(f"{out}/quarantine/booking_batch")
    assert appended.count() == outcome.where("accepted").count() > 0
    assert quarantined.count() == outcome.where("NOT accepted").count() > 0
    assert appended.schema == read_table(spark, root, "reservation").schema
    assert read_table(spark, root, "reservation").count() == 16000


def test_stay_changes_replace_their_rows(spark):
    root, out = data_root("sf0.01"), fresh()
    outcome = ingest.update_reservations(spark, root, warehouse=out)
    snapshot = spark.read.parquet(table_path(out, "reservation"))
    stored = read_table(spark, root, "reservation")
    assert snapshot.count() == stored.count()
    changed = outcome.where("accepted").select(F.col("reservation_id").alias("id"), "arrival", "departure", "sum")
    got = snapshot.join(changed.select("id"), "id", "left_semi").select("id", "arrival", "departure", "sum")
    assert rows_of(got.collect()) == rows_of(changed.collect())
    untouched = stored.join(changed.select("id"), "id", "left_anti")
    assert rows_of(snapshot.join(changed.select("id"), "id", "left_anti").collect()) == rows_of(untouched.collect())


def test_category_delete_nulls_rooms(spark):
    root, out = data_root("sf0.01"), fresh()
    outcome = {r.suite_type_id: r for r in ingest.delete_suite_types(spark, root, warehouse=out).collect()}
    suites = spark.read.parquet(table_path(out, "suite"))
    types = spark.read.parquet(table_path(out, "suite_type"))
    deleted = [k for k, r in outcome.items() if r.outcome == "deleted"]
    assert deleted
    assert types.where(F.col("id").isin(deleted)).count() == 0
    assert suites.where(F.col("suite_type_id").isin(deleted)).count() == 0
    nulled = sum(r.suites_nulled for r in outcome.values())
    stored_nulls = read_table(spark, root, "suite").where("suite_type_id IS NULL").count()
    assert suites.where("suite_type_id IS NULL").count() == stored_nulls + nulled


def test_clustered_layout_keeps_rows_and_sorts_files(spark):
    root, out = data_root("sf0.01"), fresh()
    back = ingest.cluster_reservations_by_suite(spark, root, warehouse=out)
    assert rows_of(back.collect()) == rows_of(read_table(spark, root, "reservation").collect())
    per_file = back.withColumn("_file", F.input_file_name()).groupBy("_file").agg(
        F.min("suite_number").alias("lo"), F.max("suite_number").alias("hi")
    ).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo
    assert spark.table("suite_by_type").count() == read_table(spark, root, "suite").count()


def test_schema_mismatch_fails(spark):
    root = fresh()
    spark.range(3).withColumnRenamed("id", "suite_number").write.parquet(table_path(root, "suite"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "suite")


def test_views_are_queryable_after_loading(spark):
    ingest.load_hotel_tables(spark, data_root("sf0.001")).collect()
    for name in ["suite_view", "reservation_total_view", "client_contacts", "reservation"]:
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n > 0


def _deliver(spark, folder, t, **feeds):
    """A folder with the stored tables and feeds, those not given being empty."""
    for name in (*STORED_TABLES, *FEEDS):
        rows = t.get(name) if name in STORED_TABLES else frame(spark, name, feeds.get(name, []))
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_a_repeated_delivery_adds_nothing_and_a_new_one_sees_the_first(spark, tmp_path):
    t = hotel(spark, stays=[stay(7, d(1), d(3))])
    first = _deliver(spark, tmp_path / "1", t, booking_batch=[booking(1, d(5), d(8)), booking(1, d(5), d(8)), booking(2, d(2), d(4))])
    second = _deliver(spark, tmp_path / "2", t, booking_batch=[booking(1, d(6), d(9)), booking(2, d(10), d(12))])
    out = str(tmp_path / "out")
    load = lambda root: {(r.seq, r.id, r.rules) for r in ingest.ingest_bookings(spark, root, warehouse=out).collect()}
    assert load(first) == load(first) == {(1, 8, None), (2, None, "conflict")}
    assert load(second) == load(second) == {(1, None, "conflict"), (2, 9, None)}
    stored = read_table(spark, out, "reservation").collect()
    assert sorted((r.id, r.arrival) for r in stored) == [(8, d(5)), (9, d(10))]


def test_nightly_load_feeds_build_on_each_other(spark, tmp_path):
    sent = dt.datetime(2029, 1, 1)
    guest = (1, sent, "N1", "Eve", "Test", "1980-01-01", "1 Test Street", "2 Test Street", "+300", "eve@example.com")
    t = hotel(spark, stays=[stay(7, d(1), d(3))], service=[(4, "Spa", Decimal("5"), 1)], service_request=[(20, d(2), 4, 7)])
    root = _deliver(
        spark, tmp_path / "in", t, guest_batch=[guest, guest], service_batch=[(1, sent, "Tea", Decimal("2"), "1")],
        booking_batch=[booking(1, d(5), d(8), guest="N1"), booking(2, d(5), d(8), guest="N2")],
        stay_change=[(1, sent, 8, 1001, d(10), d(12), "CARD"), (2, sent, 7, 1001, d(11), d(14), "CARD")],
        request_batch=[(1, sent, "2030-01-11", 5, 8), (2, sent, "2030-01-06", 5, 8)],
    )
    want = {
        ("guest_batch", 1, None, "N1"), ("service_batch", 1, None, "5"), ("booking_batch", 1, None, "8"),
        ("booking_batch", 2, "unknown_client", None), ("stay_change", 1, None, "8"), ("stay_change", 2, "conflict", None),
        ("request_batch", 1, None, "21"), ("request_batch", 2, "outside_stay", None),
    }
    out = str(tmp_path / "out")
    for _ in range(2):  # the second load adds nothing
        found = nightly.nightly_load(spark, root, warehouse=out)
        assert {(r.feed, r.seq, r.rules, r.row_key) for r in found.collect()} == want
    loads = os.listdir(os.path.join(out, "loads"))
    assert len(loads) == 1
    after = os.path.join(out, "loads", loads[0])
    assert sorted((r.id, r.arrival) for r in read_table(spark, after, "reservation").collect()) == [(7, d(1)), (8, d(10))]
    assert {r.id for r in read_table(spark, after, "service_request").collect()} == {20, 21}
    other = _deliver(spark, tmp_path / "next", t, booking_batch=[booking(1, d(11), d(13)), booking(2, d(20), d(21), guest="N1")])
    found = nightly.nightly_load(spark, other, warehouse=out)
    assert {(r.seq, r.rules, r.row_key) for r in found.collect()} == {(1, "conflict", None), (2, None, "9")}


def test_guest_merge_takes_the_person_from_the_first_row_and_contacts_from_the_last(spark):
    row = lambda seq, passport, first, phone: (
        seq, dt.datetime(2029, 1, 9 - seq), passport, first, "Test", "1980-01-01", "1 Test Street", "2 Test Street", phone, "x@example.com"
    )
    t = hotel(spark)
    rows = [row(1, "N1", "Eve", "+1"), row(3, "N1", "Eva", "+3"), row(2, "N1", "Ewa", "+2"), row(4, "N1", "Eve", "bad"), row(5, "T001", "Zoe", "+5"), row(5, "T001", "Zoe", "+5"), row(6, "t001", "Low", "+6")]
    checked = rules.check_guest_feed(frame(spark, "guest_batch", rows))
    merged = {r.passport_number: r for r in rules.merge_guests(t.client, checked, "2024-06-15").collect()}
    assert {p: (r.first_name, r.phone_number, r.change) for p, r in merged.items()} == {
        "N1": ("Eve", "+3", "inserted"), "T001": ("Ann", "+5", "updated"), "T002": ("Bob", "+200", "unchanged"), "t001": ("Low", "+6", "inserted"),
    }
    assert merged["N1"].registration_date == dt.datetime(2024, 6, 15) and merged["T001"].registration_date is None

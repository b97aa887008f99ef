"""Row rules, defaults, deletes and lookups on hand-made rows (all values made up)."""

import datetime as dt
from decimal import Decimal

from hostelry.operators import ingest, quality, reports
from tests.helpers import d, frame, hotel, stay

SENT = dt.datetime(2029, 1, 1)


def guest(seq, passport="G1", first="Ann", phone="+123", email="a@example.com", birth="1980-01-01"):
    return (seq, SENT, passport, first, "Test", birth, "1 Test Street", "2 Test Street", phone, email)


def test_phone_formats(spark):
    t = hotel(spark)
    rows = [guest(1, "P1", phone="+123"), guest(2, "P2", phone="123"), guest(3, "P3", phone="12 3"), guest(4, "P4", phone="123\n")]
    out = {r.seq: r.rules for r in ingest.ingest_clients(t, frame(spark, "guest_batch", rows), SENT).collect()}
    assert out == {1: None, 2: None, 3: "phone_format", 4: "phone_format"}


def test_guest_rules_and_repeats(spark):
    t = hotel(spark)
    rows = [
        guest(1, "T001"),  # already stored
        guest(2, "N1", first=""),  # empty name is missing
        guest(3, "N1"),
        guest(4, "N1"),  # repeats seq 3
        guest(5, "N2", email="NO-AT.EXAMPLE.COM", birth="31.04.1980"),
        guest(5, "N2", email="NO-AT.EXAMPLE.COM", birth="31.04.1980"),  # redelivered copy
        guest(6, "N3", email="UPPER@EXAMPLE.COM", birth="5.1.1980"),
    ]
    out = {r.seq: r for r in ingest.ingest_clients(t, frame(spark, "guest_batch", rows), SENT).collect()}
    assert len(out) == 6
    assert out[1].rules == "primary_key"
    assert out[2].rules == "not_null" and out[2].first_name is None
    assert out[3].accepted and out[4].rules == "primary_key"
    assert out[5].rules == "date_format,email_format"
    assert out[6].accepted and out[6].birth_date == d(5, 1, 1980) and out[6].registration_date == SENT


def test_suite_defaults_and_ranges(spark):
    t = hotel(spark)
    batch = spark.createDataFrame(
        [(1, 1000, 1), (2, 1001, 1), (3, 9998, 1), (4, 9999, 1), (5, 1003, 7), (6, 1003, 1), (7, 1003, 1), (8, 1003, 7)],
        "seq long, suite_number int, suite_type_id long",
    )
    out = {r.seq: r for r in ingest.ingest_suites(t, batch).collect()}
    assert out[1].rules == "range" and out[4].rules == "range"
    assert out[2].rules == "primary_key"  # room 1001 is stored
    assert out[3].accepted and out[3].suite_status == 1
    assert out[5].rules == "unknown_type" and out[6].accepted  # a rejected row blocks nothing
    assert out[7].rules == "primary_key" and out[8].rules == "primary_key,unknown_type"


def test_status_null_passes_and_two_fails(spark):
    t = hotel(spark, suite=[(1001, 1, None), (1002, None, 2)])
    rules = {(r.row_key, r.rule) for r in quality.check_domains({"suite": t.suite}).collect()}
    assert rules == {("1002", "domain:suite_status")}


def test_service_status_conversion(spark):
    t = hotel(spark, service=[(7, "Breakfast", Decimal("15.0000"), 1)])
    rows = [
        (1, SENT, "Spa", Decimal("-5.0000"), " 1"),
        (2, SENT, "Spa", Decimal("5.0000"), "x"),
        (3, SENT, "Spa", Decimal("5.0000"), "2"),
        (4, SENT, None, Decimal("5.0000"), "0"),
        (5, SENT, "Spa", Decimal("5.0000"), "9" * 20),
    ]
    out = {r.seq: r for r in ingest.ingest_services(t, frame(spark, "service_batch", rows)).collect()}
    assert out[1].accepted and out[1].id == 8 and out[1].service_status == 1
    assert out[2].rules == "conversion" and out[2].service_status is None
    assert out[3].rules == "domain"
    assert out[4].rules == "not_null"
    assert out[5].rules == "domain" and out[5].service_status is None  # too long to store


def test_empty_contacts_pass_the_format_rules(spark):
    row = lambda p, phone, email: (p, "Ann", "Test", d(1, 1, 1980), "1 Test Street", "2 Test Street", phone, email, None)
    t = hotel(spark, client=[row("T1", "", ""), row("T2", " ", "a@b"), row("T3", "+1", "a@b.c")])
    found = {(r.row_key, r.rule) for r in quality.check_contact_formats({"client": t.client}).collect()}
    assert found == {("T2", "format:phone_number"), ("T2", "format:email")}


def test_category_names_and_layouts(spark):
    rows = [
        (1, "Garden", 2, Decimal("10"), "ROOM", 1, 1),
        (2, "", 2, Decimal("10"), "ROOM", 2, 1),
        (3, " ", 2, Decimal("10"), "ROOM", 2, 1),
        (4, "Garden", 2, Decimal("10"), "APARTMENT", 2, 3),
        (5, "Lake", 2, Decimal("10"), "ROOM", 2, 1),
        (6, "Villa", 2, Decimal("10"), "VILLA", 2, 1),
        (7, "Tower", 0, Decimal("10"), "ROOM", 1, 2),
    ]
    batch = spark.createDataFrame(
        rows, "seq long, name string, capacity int, price decimal(18,4), suite_variant string, beds_count int, rooms_count int"
    )
    out = {r.seq: r for r in ingest.ingest_suite_types(batch).collect()}
    assert out[1].accepted and out[1].id == 1
    assert out[2].rules == "not_null"
    assert out[3].accepted and out[3].id == 2  # one space is a name
    assert out[4].rules == "unique"  # name taken by seq 1
    assert out[5].rules == "unique"  # layout taken by seq 3
    assert out[6].rules == "domain"
    assert out[7].rules == "consistency,range"


def test_delete_category_blocked_then_allowed(spark):
    t = hotel(spark)
    keys = spark.createDataFrame([(1,), (5,)], "suite_type_id long")
    outcome, _, _ = ingest.delete_suite_types(t, keys)
    assert {r.suite_type_id: r.outcome for r in outcome.collect()} == {1: "blocked", 5: "not_found"}
    t2 = t.replace(suite_type_spec=frame(spark, "suite_type_spec", []))
    outcome, types, suites = ingest.delete_suite_types(t2, keys)
    assert {r.suite_type_id: (r.outcome, r.suites_nulled) for r in outcome.collect()} == {1: ("deleted", 2), 5: ("not_found", 0)}
    assert types.count() == 0 and suites.where("suite_type_id IS NULL").count() == 2


def test_category_patterns(spark):
    t = hotel(
        spark,
        suite_type=[(1, "Lux Apartment", 2, Decimal("500")), (2, "Single Room", 1, Decimal("100")), (3, "Double Room", 2, Decimal("150"))],
        suite=[(1001, 2, 1), (1002, 3, 1), (5001, 1, 1), (5002, None, 1)],
    )
    out = {r.pattern: r for r in reports.count_suites_of_type(t, ["Lux%", "%Room", "lux%"]).collect()}
    assert (out["Lux%"].outcome, out["Lux%"].matching_rooms, out["Lux%"].all_rooms) == ("ok", 1, 4)
    assert out["Lux%"].message == "There are 1 rooms type Lux% of all 4 rooms."
    assert out["%Room"].outcome == "ambiguous" and out["%Room"].message is None
    assert out["lux%"].message == "No rooms type lux% in this hotel."


def test_stay_change_rules(spark):
    t = hotel(spark, stays=[stay(1, d(1), d(5)), stay(2, d(10), d(15))])
    changes = frame(
        spark,
        "stay_change",
        [
            (1, SENT, 1, 1001, d(1), d(6), "CASH"),  # extend by a free day
            (2, SENT, 1, 1001, d(20), d(22), "CASH"),  # second change of stay 1
            (3, SENT, 9, 1001, d(20), d(22), "CASH"),  # unknown stay
            (4, SENT, 2, 1001, d(5), d(9), "CARD"),  # arrives on stay 1's departure day
        ],
    )
    out = {r.seq: r for r in ingest.update_reservations(t, changes).collect()}
    assert out[1].accepted and out[1].sum == Decimal("500.0000")
    assert out[2].rules == "repeated_change"
    assert out[3].rules == "unknown_reservation"
    assert out[4].rules == "conflict"


def test_delete_reports_blocked_missing_and_unreadable_keys(spark):
    t = hotel(
        spark,
        stays=[stay(1, d(1), d(5))],
        service=[(7, "Breakfast", Decimal("15.0000"), 1), (8, "Spa", Decimal("30.0000"), 1)],
        service_request=[(1, d(2), 7, 1)],
    )
    keys = spark.createDataFrame([("7",), ("8",), ("9",), ("x",), ("8",)], "key string")
    outcome, remaining = ingest.delete_unreferenced(t, "service", keys)
    got = {r.key_value: (r.outcome, r.children) for r in outcome.collect()}
    assert got == {"7": ("blocked", 1), "8": ("deleted", 0), "9": ("not_found", 0), "x": ("not_found", 0)}
    assert sorted(r.id for r in remaining.collect()) == [7]


def test_status_text_is_a_number_only_when_all_digits(spark):
    from pyspark.sql import functions as F

    from hostelry.operators.quality import status_number

    texts = [" 1", "0", "99999999999999999999", "x", "\t1", "1\n", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in df.select("i", status_number(F.col("t")).alias("n")).orderBy("i").collect()]
    assert got == [1, 0, -1, None, None, None, None, None]


def test_date_text_takes_plain_dates_only(spark):
    from hostelry.functions import parse_date_text

    texts = ["2024-01-05", " 5.1.2024 ", "05.01.2024", "005.01.2024", "+12024-01-05", "31.4.2024"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [str(r.d) for r in df.select("i", parse_date_text("t").alias("d")).orderBy("i").collect()]
    assert got == ["2024-01-05"] * 3 + ["None"] * 3


def test_references_are_matched_without_reducing_the_parent_keys(spark):
    """A parent key held twice matches like any other, and only the result is made distinct."""
    stays = [stay(i, d(1), d(2), guest=guest) for i, guest in enumerate(["T001", "T001", "T009"], 1)]
    t = hotel(spark, stays=stays)
    frames = {"client": t.client.union(t.client), "reservation": t.reservation}
    found = quality.check_foreign_keys(frames)
    assert [tuple(r) for r in found.collect()] == [("reservation", "3", "foreign_key:client_passport")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1

"""The joined views of the hotel tables, as lazy DataFrames.

Dimension sides (categories, layouts, rooms, services) are small and bounded: Catalyst's
size estimate and adaptive execution broadcast them, and fall back to a shuffle join if a
side turns out large."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.functions import full_name
from hostelry.schema import STORED_TABLES, Tables


def client_view(t: Tables) -> DataFrame:
    c = t.client
    return c.select(
        "passport_number",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "birth_date",
        "permanent_residence",
        "temporary_residence",
        "phone_number",
        "email",
        "registration_date",
    )


def client_contacts(t: Tables) -> DataFrame:
    """The unmasked contact list shared with a second team."""
    return t.client.select("first_name", "last_name", "passport_number", "email", "phone_number")


def suite_type_view(t: Tables) -> DataFrame:
    y, s = t.suite_type, t.suite_type_spec
    return y.join(s, y["id"] == s["suite_type_id"], "inner").select(
        y["id"], s["suite_variant"], y["name"], y["capacity"], y["price"], s["beds_count"], s["rooms_count"]
    )


def floor_of(suite_number) -> "F.Column":
    """The floor is the first digit of the room number, as one character of text."""
    return F.substring(suite_number.cast("string"), 1, 1)


def suite_view(t: Tables) -> DataFrame:
    """Room catalogue; rooms with no category, or whose category has no layout, drop out."""
    s, y, p = t.suite, t.suite_type, t.suite_type_spec
    return (
        s.join(y, s["suite_type_id"] == y["id"], "inner")
        .join(p, y["id"] == p["suite_type_id"], "inner")
        .select(
            s["suite_number"],
            floor_of(s["suite_number"]).alias("floor"),
            y["capacity"],
            y["name"],
            y["price"],
            p["rooms_count"],
            p["beds_count"],
            p["suite_variant"],
        )
    )


def reservation_client_view(t: Tables) -> DataFrame:
    r, c = t.reservation, t.client
    return r.join(c, r["client_passport"] == c["passport_number"], "inner").select(
        r["id"],
        r["client_passport"],
        r["suite_number"],
        r["arrival"],
        r["departure"],
        r["payment_option"],
        c["first_name"],
        c["last_name"],
        c["phone_number"],
        c["email"],
    )


def reservation_client_named_view(t: Tables) -> DataFrame:
    r, c = t.reservation, t.client
    return r.join(c, r["client_passport"] == c["passport_number"], "inner").select(
        r["id"],
        r["client_passport"],
        r["suite_number"],
        r["arrival"],
        r["departure"],
        r["payment_option"],
        full_name(c["first_name"], c["last_name"]).alias("full_name"),
        c["phone_number"],
        c["email"],
    )


def reservation_suite_view(t: Tables) -> DataFrame:
    """Stays with their room and the amount fixed at booking."""
    r = t.reservation
    v = suite_view(t)
    return r.join(v, r["suite_number"] == v["suite_number"], "inner").select(
        r["id"],
        r["client_passport"],
        r["suite_number"],
        v["floor"],
        r["arrival"],
        r["departure"],
        r["payment_option"],
        r["sum"],
        v["price"],
        v["capacity"],
        v["rooms_count"],
        v["beds_count"],
        v["suite_variant"],
    )


def reservation_total_view(t: Tables) -> DataFrame:
    """Stays with their room and a total at today's nightly rate, rounded half away from
    zero to cents, computed in decimals."""
    r = t.reservation
    v = suite_view(t)
    nights = F.datediff(r["departure"], r["arrival"])
    total = F.round(v["price"] * nights.cast("decimal(10,0)"), 2).cast("decimal(18,2)")
    return r.join(v, r["suite_number"] == v["suite_number"], "inner").select(
        r["id"],
        r["client_passport"],
        r["suite_number"],
        v["floor"],
        r["arrival"],
        r["departure"],
        r["payment_option"],
        v["price"],
        v["capacity"],
        v["rooms_count"],
        v["beds_count"],
        v["suite_variant"],
        total.alias("total_price"),
    )


def service_request_view(t: Tables) -> DataFrame:
    q, s = t.service_request, t.service
    return q.join(s, q["service_id"] == s["id"], "inner").select(
        q["id"], q["service_request_date"], s["service_name"], s["service_price"]
    )


VIEWS = {
    "client_view": client_view,
    "client_contacts": client_contacts,
    "suite_type_view": suite_type_view,
    "suite_view": suite_view,
    "reservation_client_view": reservation_client_view,
    "reservation_client_named_view": reservation_client_named_view,
    "reservation_suite_view": reservation_suite_view,
    "reservation_total_view": reservation_total_view,
    "service_request_view": service_request_view,
}


def register_views(spark: SparkSession, t: Tables) -> list[str]:
    """Make the seven tables and nine views queryable by name from ``spark.sql``."""
    for name in STORED_TABLES:
        t.get(name).createOrReplaceTempView(name)
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
    return list(STORED_TABLES) + list(VIEWS)

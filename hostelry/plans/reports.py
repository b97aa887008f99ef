"""Jobs over the stored tables: views, reports, lookups and analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hostelry.operators import availability, demand, reports, views
from hostelry.sources import load_tables, read_feed

COUNT_PATTERNS = ["Garden Room A", "Garden%", "Résidence%", "garden%", "%Apartment C"]


def reservations_per_suite(spark: SparkSession, root: str) -> DataFrame:
    return reports.reservations_per_suite(load_tables(spark, root))


def count_suites_of_type(spark: SparkSession, root: str, patterns: list[str] | None = None) -> DataFrame:
    return reports.count_suites_of_type(load_tables(spark, root), COUNT_PATTERNS if patterns is None else patterns)


def arrival_status(spark: SparkSession, root: str, as_of: str = reports.DEFAULT_AS_OF) -> DataFrame:
    return reports.arrival_status(load_tables(spark, root), as_of)


def arrival_status_corrected(spark: SparkSession, root: str, as_of: str = reports.DEFAULT_AS_OF) -> DataFrame:
    return reports.arrival_status(load_tables(spark, root), as_of, corrected=True)


def first_suites(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return reports.first_suites(load_tables(spark, root), n)


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_drift(load_tables(spark, root))


def suites_outside_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return reports.suites_outside_catalogue(load_tables(spark, root))


def service_usage_by_service(spark: SparkSession, root: str) -> DataFrame:
    return reports.service_usage_by_service(load_tables(spark, root))


def guest_stay_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.guest_stay_history(load_tables(spark, root))


def suite_occupancy_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.suite_occupancy_by_month(load_tables(spark, root))


def booked_revenue_by_suite_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.booked_revenue_by_suite_type(load_tables(spark, root))


def service_spend_per_reservation(spark: SparkSession, root: str) -> DataFrame:
    return reports.service_spend_per_reservation(load_tables(spark, root))


def daily_house_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_house_count(load_tables(spark, root))


def approx_distinct_guests_per_suite_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_guests_per_suite_type(load_tables(spark, root))


def approx_nights_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_nights_quantiles(load_tables(spark, root))


def client_view(spark: SparkSession, root: str) -> DataFrame:
    return views.client_view(load_tables(spark, root))


def client_contacts(spark: SparkSession, root: str) -> DataFrame:
    return views.client_contacts(load_tables(spark, root))


def suite_type_view(spark: SparkSession, root: str) -> DataFrame:
    return views.suite_type_view(load_tables(spark, root))


def suite_view(spark: SparkSession, root: str) -> DataFrame:
    return views.suite_view(load_tables(spark, root))


def reservation_client_view(spark: SparkSession, root: str) -> DataFrame:
    return views.reservation_client_view(load_tables(spark, root))


def reservation_client_named_view(spark: SparkSession, root: str) -> DataFrame:
    return views.reservation_client_named_view(load_tables(spark, root))


def reservation_suite_view(spark: SparkSession, root: str) -> DataFrame:
    return views.reservation_suite_view(load_tables(spark, root))


def reservation_total_view(spark: SparkSession, root: str) -> DataFrame:
    return views.reservation_total_view(load_tables(spark, root))


def service_request_view(spark: SparkSession, root: str) -> DataFrame:
    return views.service_request_view(load_tables(spark, root))


def occupancy_by_floor_and_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.occupancy_by_floor_and_month(load_tables(spark, root))


def overbooked_nights(spark: SparkSession, root: str) -> DataFrame:
    return reports.overbooked_nights(load_tables(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(load_tables(spark, root))


def household_contacts(spark: SparkSession, root: str) -> DataFrame:
    return reports.household_contacts(load_tables(spark, root))


def vacancy_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.vacancy_gaps(load_tables(spark, root))


def duplicate_guests(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_guests(load_tables(spark, root))


def services_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    return reports.services_ordered_together(load_tables(spark, root).service_request)


def revpar_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.revpar_by_month(t.reservation, t.suite)


def booking_pace(spark: SparkSession, root: str) -> DataFrame:
    return demand.booking_pace(read_feed(spark, root, "booking_batch"))


def forecast_demand(spark: SparkSession, root: str, first_night: dt.date = dt.date(2026, 1, 1), nights: int = 90) -> DataFrame:
    t = load_tables(spark, root)
    return demand.forecast_demand(t.reservation, t.suite, first_night, nights)


def stay_availability(
    spark: SparkSession, root: str, first_day: dt.date = dt.date(2024, 6, 15), days: int = 365, max_nights: int = 14
) -> DataFrame:
    t = load_tables(spark, root)
    return availability.stay_availability(t.suite_type, t.suite, t.reservation, first_day, days, max_nights)

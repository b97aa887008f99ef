"""Jobs for the booking rules over the incoming booking and request feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostelry.operators import availability, bookings
from hostelry.operators.reports import DEFAULT_AS_OF
from hostelry.sources import load_tables, read_feed, read_table


def price_reservations(spark: SparkSession, root: str) -> DataFrame:
    return bookings.price_reservations(load_tables(spark, root), read_feed(spark, root, "booking_batch"))


def booking_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return bookings.booking_conflicts(read_feed(spark, root, "booking_batch"), read_table(spark, root, "reservation"))


def booking_conflicts_closed(spark: SparkSession, root: str) -> DataFrame:
    return bookings.booking_conflicts(
        read_feed(spark, root, "booking_batch"), read_table(spark, root, "reservation"), overlap="closed"
    )


def admit_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bookings.admit_bookings(read_feed(spark, root, "booking_batch"), read_table(spark, root, "reservation"))


def admit_bookings_closed(spark: SparkSession, root: str) -> DataFrame:
    return bookings.admit_bookings(
        read_feed(spark, root, "booking_batch"), read_table(spark, root, "reservation"), overlap="closed"
    )


def requests_outside_stay(spark: SparkSession, root: str) -> DataFrame:
    return bookings.incoming_requests_outside_stay(
        read_feed(spark, root, "request_batch"), read_table(spark, root, "reservation")
    )


def stored_requests_outside_stay(spark: SparkSession, root: str) -> DataFrame:
    return bookings.stored_requests_outside_stay(
        read_table(spark, root, "service_request"), read_table(spark, root, "reservation")
    )


def past_dated_bookings(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return bookings.past_dated_bookings(read_feed(spark, root, "booking_batch"), as_of)


def stored_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bookings.stored_double_bookings(read_table(spark, root, "reservation"))


def alternative_suites(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return availability.alternative_suites(read_feed(spark, root, "booking_batch"), t.reservation, t.suite)

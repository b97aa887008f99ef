"""Validation jobs over the stored tables and the incoming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostelry.operators import quality
from hostelry.plans.store import materialise, output_dir
from hostelry.schema import STORED_TABLES
from hostelry.sources import read_table


def _frames(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    names = list(STORED_TABLES) + ["guest_batch", "booking_batch", "request_batch", "service_batch"]
    return quality.check_not_null(_frames(spark, root, names))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    names = ["client", "suite_type", "suite_type_spec", "service", "reservation", "guest_batch", "booking_batch", "service_batch"]
    return quality.check_lengths(_frames(spark, root, names))


def check_contact_formats(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_contact_formats(_frames(spark, root, ["client", "guest_batch"]))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    names = ["suite_type_spec", "suite", "service", "reservation", "booking_batch", "service_batch"]
    return quality.check_domains(_frames(spark, root, names))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(_frames(spark, root, ["suite_type", "suite_type_spec", "suite"]))


def check_row_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_row_consistency(_frames(spark, root, ["suite_type_spec", "reservation", "booking_batch"]))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(_frames(spark, root, list(STORED_TABLES) + ["guest_batch"]))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_keys(_frames(spark, root, ["suite_type", "suite_type_spec"]))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    names = list(STORED_TABLES) + ["booking_batch", "request_batch"]
    return quality.check_foreign_keys(_frames(spark, root, names))


def audit_stored_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every violation in the stored tables, written as a table and read back."""
    out = output_dir(spark, "audit_stored_tables", warehouse)
    audit = quality.audit_stored_tables(_frames(spark, root, STORED_TABLES))
    return materialise(audit, f"{out}/violations")

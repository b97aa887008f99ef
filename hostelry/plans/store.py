"""Writing job results: one materialised outcome, then the tables derived from it.

An outcome is written once and read back, which cuts its lineage: the accepted rows, the
quarantine and any reply all come from the written copy, so the rules are evaluated once
and an executor lost later recomputes from files, not from the whole plan."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.schema import KEYS, Tables
from hostelry.session import completed_folders, new_output_dir
from hostelry.sources import append_rows, conform, read_feed, read_table, table_path


def output_dir(spark: SparkSession, label: str, warehouse: str | None) -> str:
    return warehouse.rstrip("/") if warehouse else new_output_dir(spark, label)


def materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def delivery_name(batch: DataFrame) -> str:
    """A name that equal deliveries of a feed share, whatever the order and copies of their rows."""
    rows = batch.dropDuplicates(["seq"]).agg(F.count("*"), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))).first()
    return f"{rows[0]}-{int(rows[1] or 0) % 2**128:032x}"


def _holds_additions(spark: SparkSession, warehouse: str, table: str) -> bool:
    """Whether the warehouse's table has only rows to add to the stored one, not a new version."""
    return bool(completed_folders(spark, f"{warehouse}/added/{table}"))


def tables_with_deliveries(spark: SparkSession, root: str, warehouse: str) -> Tables:
    """The stored tables with the rows that earlier deliveries added in ``warehouse``. A table
    that was written there as a new version replaces the stored one."""

    def read(name: str) -> DataFrame:
        if not completed_folders(spark, table_path(warehouse, name)):
            return read_table(spark, root, name)
        written = read_table(spark, warehouse, name)
        return read_table(spark, root, name).unionByName(written) if _holds_additions(spark, warehouse, name) else written

    return Tables(read)


def load_delivery(
    spark: SparkSession, root: str, warehouse: str, feed: str, table: str, decide: Callable[[Tables, DataFrame], DataFrame]
) -> DataFrame:
    """Load one delivery of a feed: ``decide`` gives the outcome of its rows against the tables
    as earlier deliveries left them; accepted rows join ``table`` and rejected ones the
    quarantine. A delivery that was loaded before adds nothing and returns its first outcome;
    one that was interrupted is taken up where it stopped, and must be before the next."""
    batch = read_feed(spark, root, feed)
    name = delivery_name(batch)
    decided = completed_folders(spark, f"{warehouse}/outcome/{feed}/{name}-*")
    if not decided:
        decided = [f"{warehouse}/outcome/{feed}/{name}-{uuid.uuid4().hex[:12]}"]
        decide(tables_with_deliveries(spark, root, warehouse), batch).write.parquet(decided[0])
    outcome = spark.read.parquet(decided[0])
    if completed_folders(spark, f"{warehouse}/loaded/{feed}/{name}"):
        return outcome
    accepted, path = conform(outcome.where("accepted"), table), table_path(warehouse, table)
    if completed_folders(spark, path):
        there = read_table(spark, warehouse, table).select(KEYS[table])
        accepted = accepted.join(there, KEYS[table], "left_anti")
    else:
        spark.range(0).write.mode("ignore").parquet(f"{warehouse}/added/{table}")
    append_rows(accepted, path, table)
    outcome.where("not accepted").write.mode("append").parquet(f"{warehouse}/quarantine/{feed}")
    spark.range(0).write.parquet(f"{warehouse}/loaded/{feed}/{name}")
    return outcome


def store_outcome(outcome: DataFrame, warehouse: str, feed: str, table: str | None) -> DataFrame:
    """Write the per-row outcome, append accepted rows to ``table`` and put rejected rows with
    their rules in the quarantine."""
    written = materialise(outcome, f"{warehouse}/outcome/{feed}/{uuid.uuid4().hex}")
    if table is not None:
        append_rows(written.where("accepted"), table_path(warehouse, table), table)
    written.where(~F.col("accepted")).write.mode("append").parquet(f"{warehouse}/quarantine/{feed}")
    return written


def write_snapshot(df: DataFrame, warehouse: str, table: str) -> str:
    """Write a full new version of a table; the stored version is never modified."""
    path = table_path(warehouse, table)
    conform(df, table).write.mode("errorifexists").parquet(path)
    return path

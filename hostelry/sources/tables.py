"""Scans and sinks for the seven stored tables and the incoming feeds.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files). Reads always
use the declared schema, never an inferred one, so a column that changed type fails loudly
instead of turning into NULLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostelry.schema import SCHEMAS, Tables


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    have = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if sorted(have, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        raise SchemaMismatch(f"{where}: found {have}, declared {want}")


def verify_files(spark: SparkSession, path: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the files at ``path`` have the declared columns of ``name``."""
    reader = lambda: spark.read.option("recursiveFileLookup", "true")
    found = reader().parquet(path)
    if len(found.inputFiles()) > 1:
        try:
            found = reader().option("mergeSchema", "true").parquet(path)
        except Exception as error:
            if "MERGE" not in str(error).upper():
                raise
            raise SchemaMismatch(f"{path}: its files have different types for one column") from error
    _check_schema(found.schema, SCHEMAS[name], path)


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Scan one table or feed with its declared schema, in subfolders too. With ``verify``
    the columns and types found in the Parquet footers are compared with the declaration
    first; the footers of a table of several files are read by the executors. A column that
    only some of the files lack is not noticed and reads as NULL there."""
    path = table_path(root, name)
    if verify:
        verify_files(spark, path, name)
    return spark.read.option("recursiveFileLookup", "true").schema(SCHEMAS[name]).parquet(path)


def read_feed(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Scan an incoming feed. Redelivered copies share their ``seq``; callers dedupe."""
    return read_table(spark, root, name, verify)


def load_tables(spark: SparkSession, root: str, verify: bool = True) -> Tables:
    """The seven stored tables under ``root``; each is read (and its schema checked) when a
    job first uses it."""
    return Tables(lambda name: read_table(spark, root, name, verify))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def apply_defaults(df: DataFrame, name: str, as_of=None) -> DataFrame:
    """Fill declared defaults for columns that are absent from ``df``. An explicit NULL in a
    present column stays NULL, as a column DEFAULT only applies to omitted columns."""
    from hostelry.functions import as_of_literal

    defaults = {
        "suite": {"suite_status": F.lit(1).cast("smallint")},
        "reservation": {"sum": F.lit(0).cast(SCHEMAS["reservation"]["sum"].dataType)},
        "client": {},
    }
    if as_of is not None:
        defaults["client"]["registration_date"] = as_of_literal(as_of)
    out = df
    for column, value in defaults.get(name, {}).items():
        if column not in df.columns:
            out = out.withColumn(column, value)
    return out


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def append_rows(df: DataFrame, path: str, name: str) -> None:
    """Append rows to a table folder, matching columns by name and casting to the
    declared types."""
    conform(df, name).write.mode("append").parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    keys: list[str],
    partitions: int | None = None,
) -> None:
    """Lay a table out so that rows with equal leading key sit together, sorted.

    Range partitioning on the key plus a secondary column splits a hot key (suite 1001
    holds far more stays than any other room) over several files instead of one bucket,
    and sorted files give Parquet min/max statistics that let a filter on the key skip
    row groups."""
    cols = [F.col(k) for k in keys]
    # Without an explicit count, adaptive execution sizes the ranges to its advisory
    # partition size, so file sizes follow the data rather than the cluster.
    laid = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    (
        laid.sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .parquet(path)
    )

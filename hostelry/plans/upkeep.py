"""Jobs that write new versions of the stored tables: cleaned ones, and ones without the
personal data of past guests. The stored versions are never modified."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hostelry.operators import upkeep
from hostelry.plans.store import materialise, output_dir, write_snapshot
from hostelry.sources import load_tables, read_table


def clean_stored_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the seven tables without the rows that break a rule or depend on such a row, and
    those rows with their rules under ``<warehouse>/quarantine``. Returns each row's broken
    rules and what was done."""
    out = output_dir(spark, "clean_stored_tables", warehouse)
    clean, reports = {}, []
    for name in upkeep.PARENTS_FIRST:
        stored = read_table(spark, root, name)
        reports.append(f"{out}/violations/{name}")
        broken = materialise(upkeep.broken_rules(name, stored, {p: clean[p] for p in upkeep.parents_of(name)}), reports[-1])
        upkeep.removed_rows(name, stored, broken).write.parquet(f"{out}/quarantine/{name}")
        write_snapshot(upkeep.kept_rows(name, stored, broken), out, name)
        clean[name] = read_table(spark, out, name)
    return spark.read.parquet(*reports)


def erase_past_guests(
    spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 1, 1), warehouse: str | None = None
) -> DataFrame:
    """Write client and reservation with substitutes for guests who have neither stayed nor
    registered since ``cutoff``. Returns every stay with its guest's passport or substitute.
    The key behind the substitutes is never stored: another run gives other ones."""
    out = output_dir(spark, "erase_past_guests", warehouse)
    t = load_tables(spark, root)
    client, reservation = upkeep.erase_past_guests(t.client, t.reservation, cutoff, upkeep.secret_key(spark))
    write_snapshot(client, out, "client")
    stays = materialise(reservation.select("id", "client_passport", "erased"), f"{out}/erased_stays")
    write_snapshot(reservation, out, "reservation")
    return stays

"""Cleaning stored tables and erasing personal data from them.

Both work with keys: a table is joined once with the keys of its broken rows or of the guests to
keep, and everything written follows from that join."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.operators import quality
from hostelry.schema import FOREIGN_KEYS, KEYS, UNIQUE_KEYS

#: The stored tables in an order in which each comes after those it refers to.
PARENTS_FIRST = ("suite_type", "suite_type_spec", "suite", "client", "service", "reservation", "service_request")
#: A room outlives its category, whose key it loses.
OPTIONAL_PARENT = {"suite": "suite_type_id"}


def parents_of(name: str) -> list[str]:
    return [parent for child, _, parent, _ in FOREIGN_KEYS if child == name]


def _surplus(df: DataFrame, name: str) -> DataFrame:
    """Rows that share a unique key with a row of smaller first column."""
    columns, key = UNIQUE_KEYS[name], KEYS[name]
    firsts = df.dropna(subset=columns).groupBy(*columns).agg(F.min(key).alias("_first"))
    return df.join(firsts, columns).where(F.col(key) > F.col("_first")).select(
        F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.lit(quality.unique_rule(name)).alias("rule")
    )


def broken_rules(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Every rule that a row of the table breaks, given its parents' cleaned tables, with the
    ``action`` it calls for. Rows that share a primary key are judged as one. Unique keys are
    judged last, among rows that break nothing else."""
    found = quality.violations(df, name, quality.row_rule_flags(name, df))
    found = found.unionByName(quality.check_primary_keys({name: df})).unionByName(quality.check_foreign_keys({name: df, **parents}))
    if name == "service_request":
        found = found.unionByName(quality.check_request_dates(df, parents["reservation"]))
    found = found.distinct()
    if name in UNIQUE_KEYS:
        found = found.unionByName(_surplus(_with_rules(df, name, found).where("rules is null"), name))
    if name not in OPTIONAL_PARENT:
        return found.withColumn("action", F.lit("removed"))
    others = found.where(F.col("rule") != f"foreign_key:{OPTIONAL_PARENT[name]}").select("row_key").distinct().withColumn("_removed", F.lit(True))
    same = found["row_key"].eqNullSafe(others["row_key"])
    return found.join(others, same, "left").select(found["*"], F.when(F.col("_removed"), "removed").otherwise("unlinked").alias("action"))


def _with_rules(df: DataFrame, name: str, broken: DataFrame) -> DataFrame:
    """The rows with the sorted names of the rules they break in ``rules``, or NULL."""
    rules = broken.groupBy("row_key").agg(F.array_join(F.array_sort(F.collect_set("rule")), ",").alias("rules"))
    return df.join(rules, F.col(KEYS[name]).cast("string").eqNullSafe(rules["row_key"]), "left").drop("row_key")


def removed_rows(name: str, df: DataFrame, broken: DataFrame) -> DataFrame:
    return _with_rules(df, name, broken.where("action = 'removed'")).where("rules is not null")


def kept_rows(name: str, df: DataFrame, broken: DataFrame) -> DataFrame:
    """The rows that stay; those whose optional parent is gone no longer refer to it."""
    kept = _with_rules(df, name, broken.where("action = 'removed'")).where("rules is null").drop("rules")
    if name in OPTIONAL_PARENT:
        column = OPTIONAL_PARENT[name]
        kept = _with_rules(kept, name, broken.where("action = 'unlinked'")).withColumn(column, F.when(F.col("rules").isNull(), F.col(column)))
    return kept.select(df.columns)


#: What an erased guest's columns say; the values keep the declared column rules.
ERASED_GUEST = {
    "first_name": "Erased",
    "last_name": "Guest",
    "birth_date": dt.date(1900, 1, 1),
    "permanent_residence": "erased",
    "temporary_residence": "erased",
    "phone_number": "0",
    "email": "erased@example.invalid",
}


def secret_key(spark: SparkSession) -> Column:
    """A new random key, for this session's memory only. It is read as data, not written into
    an expression, so query plans and event logs don't show it."""
    return spark.createDataFrame([(secrets.token_bytes(32),)], "key binary").scalar()


def substitute(passport: Column, key: Column) -> Column:
    """16 characters that only the key's holder could link to a passport. They carry 96 bits:
    among a billion guests, the chance that any two share them is about one in 10^11."""
    digest = F.sha2(F.concat(key, passport.cast("binary")), 256)
    return F.base64(F.unhex(F.substring(digest, 1, 24)))


def erase_past_guests(client: DataFrame, reservation: DataFrame, cutoff: dt.date, key: Column) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``erased``. Guests with no stay that departs on or after
    ``cutoff`` and no registration since get a substitute for their passport, the same in
    both tables, and lose their personal data. Rows without a passport stay as they are."""
    recent = reservation.where(F.col("departure") >= F.lit(cutoff)).select(F.col("client_passport").alias("_kept"))
    registered = client.where(F.col("registration_date") >= F.lit(cutoff)).select("passport_number")
    kept = recent.union(registered).distinct()

    def marked(df: DataFrame, column: str) -> DataFrame:
        passport = F.col(column)
        found = df.join(kept, passport == F.col("_kept"), "left").withColumn("erased", F.col("_kept").isNull() & passport.isNotNull())
        return found.drop("_kept").withColumn(column, F.when(F.col("erased"), substitute(passport, key)).otherwise(passport))

    guests = marked(client, "passport_number")
    blank = {c: F.when(F.col("erased"), F.lit(value)).otherwise(F.col(c)) for c, value in ERASED_GUEST.items()}
    return guests.withColumns(blank), marked(reservation, "client_passport")

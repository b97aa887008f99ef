"""Integrity rules of the hotel tables as validation jobs.

Parquet has no NOT NULL, CHECK, UNIQUE or FOREIGN KEY enforcement, so each rule becomes a
column expression (row rules) or a join (key rules). Every check returns
``(table_name, row_key, rule)`` rows and works on a stored table or on an incoming feed.
A table is scanned once per check: all of its rules are evaluated in one projection and
the failures exploded, never one scan per rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostelry.functions import byte_length, empty_as_null, missing, parse_date_text, violated
from hostelry.schema import (
    EMAIL_PATTERN,
    FEEDS,
    FOREIGN_KEYS,
    KEYS,
    PAYMENT_OPTIONS,
    PHONE_PATTERN,
    REQUIRED,
    STATUSES,
    SUITE_NUMBER_MAX,
    SUITE_NUMBER_MIN,
    SUITE_VARIANTS,
    UNIQUE_KEYS,
    WIDTHS,
)

VIOLATION_SCHEMA = "table_name string, row_key string, rule string"


def _row_key(name: str) -> Column:
    return F.col(KEYS[name]).cast("string")


def violations(df: DataFrame, name: str, flags: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` whose flag is true, one output row per (row, failed rule)."""
    if not flags:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    failed = F.array(*[F.when(flag, F.lit(rule)) for rule, flag in flags.items()])
    return (
        df.select(_row_key(name).alias("row_key"), F.explode(failed).alias("rule"))
        .where(F.col("rule").isNotNull())
        .select(F.lit(name).alias("table_name"), "row_key", "rule")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).distinct()


def _present(frames: dict[str, DataFrame], names) -> list[str]:
    return [n for n in names if n in frames]


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def not_null_flags(name: str, df: DataFrame) -> dict[str, Column]:
    """Required values that are NULL, or the empty string (which counts as NULL); spaces
    alone are a value."""
    return {f"not_null:{c}": missing(c, _is_text(df, c)) for c in REQUIRED.get(name, [])}


def length_flags(name: str, df: DataFrame | None = None) -> dict[str, Column]:
    """Text longer than its declared width in UTF-8 bytes; nothing is trimmed."""
    return {
        f"length:{c}": F.coalesce(byte_length(c) > width, F.lit(False))
        for c, width in WIDTHS.get(name, {}).items()
    }


def contact_flags(name: str = "client", df: DataFrame | None = None) -> dict[str, Column]:
    """Phones must be an optional plus and digits; emails local@label.rest. NULL passes, and an empty string counts as NULL."""
    if name not in ("client", "guest_batch"):
        return {}
    return {
        "format:phone_number": violated(empty_as_null("phone_number").rlike(PHONE_PATTERN)),
        "format:email": violated(empty_as_null("email").rlike(EMAIL_PATTERN)),
    }


def status_number(text: Column) -> Column:
    """Status text converted to a whole number, ignoring surrounding spaces; NULL when the
    text is not a whole number. A number too long to store becomes -1, which is no status."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?\d+\z"), F.coalesce(trimmed.try_cast("bigint"), F.lit(-1)))


def domain_flags(name: str, df: DataFrame | None = None) -> dict[str, Column]:
    """Values outside their allowed set, compared exactly (case and spaces count)."""
    payment = {"domain:payment_option": violated(F.col("payment_option").isin(*PAYMENT_OPTIONS))}
    rules = {
        "suite_type_spec": {"domain:suite_variant": violated(F.col("suite_variant").isin(*SUITE_VARIANTS))},
        "suite": {"domain:suite_status": violated(F.col("suite_status").isin(*STATUSES))},
        "service": {"domain:service_status": violated(F.col("service_status").isin(*STATUSES))},
        "reservation": payment,
        "booking_batch": payment,
        "service_batch": {
            "domain:service_status": F.col("service_status").isNotNull()
            & F.coalesce(~status_number(F.col("service_status")).isin(*STATUSES), F.lit(True))
        },
    }
    return rules.get(name, {})


def range_flags(name: str, df: DataFrame | None = None) -> dict[str, Column]:
    if name == "suite_type":
        return {
            "range:capacity": violated(F.col("capacity") > 0),
            "range:price": violated(F.col("price") > 0),
        }
    if name == "suite_type_spec":
        return {
            "range:beds_count": violated(F.col("beds_count") > 0),
            "range:rooms_count": violated(F.col("rooms_count") > 0),
        }
    if name == "suite":
        return {
            "range:suite_number": violated(F.col("suite_number").between(SUITE_NUMBER_MIN, SUITE_NUMBER_MAX))
        }
    return {}


def layout_consistent() -> Column:
    """A ROOM has one room, an APARTMENT more than one; both at least one bed."""
    v, beds, rooms = F.col("suite_variant"), F.col("beds_count"), F.col("rooms_count")
    return ((v == "ROOM") & (beds >= 1) & (rooms == 1)) | ((v == "APARTMENT") & (beds >= 1) & (rooms > 1))


def consistency_flags(name: str, df: DataFrame | None = None) -> dict[str, Column]:
    if name == "suite_type_spec":
        return {"consistency:suite_variant": violated(layout_consistent())}
    if name == "reservation":
        return {"consistency:arrival": violated(F.col("arrival") < F.col("departure"))}
    if name == "booking_batch":
        return {"consistency:arrival": violated(parse_date_text("arrival") < parse_date_text("departure"))}
    return {}


def _row_check(frames: dict[str, DataFrame], flag_builder) -> DataFrame:
    parts = []
    for name, df in frames.items():
        flags = flag_builder(name, df)
        if flags:
            parts.append(violations(df, name, flags))
    if not parts:
        return next(iter(frames.values())).sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    return _union(parts)


def check_not_null(frames: dict[str, DataFrame]) -> DataFrame:
    return _row_check(frames, not_null_flags)


def check_lengths(frames: dict[str, DataFrame]) -> DataFrame:
    return _row_check(frames, length_flags)


def check_contact_formats(frames: dict[str, DataFrame]) -> DataFrame:
    return _row_check(frames, contact_flags)


def check_domains(frames: dict[str, DataFrame]) -> DataFrame:
    return _row_check(frames, domain_flags)


def check_ranges(frames: dict[str, DataFrame]) -> DataFrame:
    return _row_check(frames, range_flags)


def check_row_consistency(frames: dict[str, DataFrame]) -> DataFrame:
    return _row_check(frames, consistency_flags)


ROW_RULES = (not_null_flags, length_flags, contact_flags, domain_flags, range_flags, consistency_flags)


def row_rule_flags(name: str, df: DataFrame) -> dict[str, Column]:
    """Every row rule of one table, to be evaluated in a single scan."""
    flags: dict[str, Column] = {}
    for builder in ROW_RULES:
        flags.update(builder(name, df))
    return flags


def first_seen(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Rows whose key already appeared in a row with smaller ``order``. The first
    occurrence comes from an aggregate, so a hot key is reduced map-side rather than
    gathered into one window partition."""
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_first"))
    return df.join(firsts, key, "left").withColumn(
        "_repeat", F.coalesce(F.col(order) > F.col("_first"), F.lit(False))
    )


def check_primary_keys(frames: dict[str, DataFrame]) -> DataFrame:
    """Stored keys held by two or more rows; incoming passports already stored or seen
    earlier in the feed."""
    spark = next(iter(frames.values())).sparkSession
    parts = [spark.createDataFrame([], VIOLATION_SCHEMA)]
    for name in _present(frames, ["client", "suite_type", "suite_type_spec", "suite", "service", "reservation", "service_request"]):
        key = KEYS[name]
        repeated = frames[name].where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
        parts.append(
            repeated.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.lit(f"primary_key:{key}").alias("rule"))
        )
    if "guest_batch" in frames:
        g = frames["guest_batch"].dropDuplicates(["seq"])
        stored = frames["client"].select(F.col("passport_number").alias("_stored")).distinct() if "client" in frames else None
        flagged = first_seen(g, "passport_number")
        known = F.lit(False)
        if stored is not None:
            flagged = flagged.join(stored, flagged["passport_number"] == stored["_stored"], "left")
            known = F.col("_stored").isNotNull()
        parts.append(violations(flagged, "guest_batch", {"primary_key:passport_number": F.col("_repeat") | known}))
    return _union(parts)


def unique_rule(name: str) -> str:
    return f"unique:{','.join(UNIQUE_KEYS[name])}"


def check_unique_keys(frames: dict[str, DataFrame]) -> DataFrame:
    """Every row of a category name, or of a (variant, beds, rooms) layout, held twice."""
    parts = []
    for name in _present(frames, UNIQUE_KEYS):
        cols, rule = UNIQUE_KEYS[name], unique_rule(name)
        df = frames[name]
        shared = df.dropna(subset=cols).groupBy(*cols).count().where("count > 1").drop("count")
        hit = df.join(shared, cols, "left_semi")
        parts.append(hit.select(F.lit(name).alias("table_name"), _row_key(name).alias("row_key"), F.lit(rule).alias("rule")))
    return _union(parts)


def check_foreign_keys(frames: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references with no parent row (exact match)."""
    spark = next(iter(frames.values())).sparkSession
    parts = [spark.createDataFrame([], VIOLATION_SCHEMA)]
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child not in frames or parent not in frames:
            continue
        # Repeated parent keys do no harm here. Without an aggregate between the shuffle and the
        # join, no task holds a table of keys, and adaptive execution can split a hot key's rows.
        keys = frames[parent].select(F.col(parent_key).alias(column))
        orphans = frames[child].where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(
            orphans.select(F.lit(child).alias("table_name"), _row_key(child).alias("row_key"), F.lit(f"foreign_key:{column}").alias("rule"))
        )
    return _union(parts)


CHECKS = (
    check_not_null,
    check_lengths,
    check_contact_formats,
    check_domains,
    check_ranges,
    check_row_consistency,
    check_primary_keys,
    check_unique_keys,
    check_foreign_keys,
)


def check_request_dates(service_request: DataFrame, reservation: DataFrame) -> DataFrame:
    """Requests dated outside the stay they are billed to."""
    from hostelry.operators.bookings import stored_requests_outside_stay

    outside = stored_requests_outside_stay(service_request, reservation)
    return outside.select(F.lit("service_request").alias("table_name"), F.col("id").cast("string").alias("row_key"), F.lit("outside_stay").alias("rule"))


def audit_stored_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Every rule violation in the stored tables, plus requests dated outside their stay.

    All row rules of a table are evaluated in one scan of it; the key rules are joins and
    aggregates; the union is made distinct once."""
    stored = {n: df for n, df in frames.items() if n not in FEEDS}
    parts = [violations(df, name, row_rule_flags(name, df)) for name, df in stored.items()]
    parts += [check_primary_keys(stored), check_unique_keys(stored), check_foreign_keys(stored)]
    parts.append(check_request_dates(stored["service_request"], stored["reservation"]))
    return _union(parts)

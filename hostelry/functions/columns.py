"""Scalar column helpers. All of them are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text arrives as ISO yyyy-MM-dd or day-first dotted d.M.yyyy (which also reads
# dd.MM.yyyy). The pattern keeps out signs, extra digits and longer years.
DATE_FORMATS = {"yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}\z", "d.M.yyyy": r"^\d{1,2}\.\d{1,2}\.\d{4}\z"}


def parse_date_text(col: Column | str) -> Column:
    """Read date text trimmed of spaces; impossible or unreadable text gives NULL."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(*[F.when(text.rlike(pattern), F.try_to_date(text, fmt)) for fmt, pattern in DATE_FORMATS.items()])


def empty_as_null(col: Column | str) -> Column:
    """An empty string counts as NULL; spaces alone are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def missing(col: Column | str, is_text: bool = True) -> Column:
    """True when a required value is absent: NULL, or the empty string for text."""
    c = F.col(col) if isinstance(col, str) else col
    if is_text:
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def byte_length(col: Column | str) -> Column:
    """Length in UTF-8 bytes, the unit in which text widths are declared."""
    return F.octet_length(F.col(col) if isinstance(col, str) else col)


def violated(rule: Column) -> Column:
    """A check fails only when it is false; an unknown (NULL) outcome passes."""
    return ~F.coalesce(rule, F.lit(True))


def rule_list(flags: dict[str, Column]) -> Column:
    """Sorted, comma-separated names of the failed rules; NULL when none failed."""
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    failed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return F.when(F.size(failed) > 0, F.array_join(failed, ","))


def like(value: Column, pattern: Column) -> Column:
    """SQL LIKE with % and _ wildcards, case-sensitive and with no escape character.

    Spark treats backslash as an escape, so a literal backslash is doubled first."""
    return F.like(value, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a NULL part counts as empty text."""
    f = F.col(first) if isinstance(first, str) else first
    g = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(f, F.lit("")), F.lit(" "), F.coalesce(g, F.lit("")))


def as_of_literal(as_of: str | dt.datetime | dt.date) -> Column:
    """A fixed moment as a timestamp without time zone, so results never depend on the
    session time zone."""
    if isinstance(as_of, dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.to_timestamp_ntz(F.lit(text))


def at_midnight(date_col: Column | str) -> Column:
    """A date taken at midnight, as a timestamp without time zone."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c.cast("timestamp_ntz")

"""Matching names against LIKE patterns without pairing every pattern with every name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.functions.columns import like


def like_matches(patterns: DataFrame, pattern_col: str, names: DataFrame, name_col: str) -> DataFrame:
    """Every (pattern row, name row) pair with ``name LIKE pattern`` (case-sensitive, no
    escape character).

    A pattern without ``%`` or ``_`` matches exactly its own text, so those patterns take
    an equi-join that scales with both sides. Only true wildcard patterns, normally few,
    are compared with every name, in a nested-loop join whose smaller side is broadcast."""
    wild = F.col(pattern_col).contains("%") | F.col(pattern_col).contains("_")
    literal = patterns.where(~wild)
    wildcard = patterns.where(wild)
    exact = literal.join(names, literal[pattern_col] == names[name_col], "inner")
    loose = wildcard.join(names, like(names[name_col], wildcard[pattern_col]), "inner")
    return exact.unionByName(loose)

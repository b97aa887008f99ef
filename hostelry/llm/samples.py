"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 30


def bounded_sample(rows: DataFrame, text: str, label: str, limit: int) -> DataFrame:
    """Different texts of each label: about ``limit`` of them, or all when there are fewer. A
    text is chosen by its hash, so the choice does not depend on partitioning and survives a
    recomputation; however often it occurs, it is taken once. Labels are few."""
    totals = rows.groupBy(label).count().collect()
    shares = [F.lit(x) for r in totals for x in (r[label], int(min(1.0, limit / r["count"]) * _SHARES))]
    if not shares:
        return rows
    most = max(min(1.0, limit / r["count"]) for r in totals)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(text)), F.lit(_SHARES))
    # The first condition is about the text alone, so it applies where the texts are read.
    rows = rows.where(drawn < int(most * _SHARES))
    return rows.where(drawn < F.element_at(F.create_map(*shares), F.col(label))).dropDuplicates([text, label])


def sampled_rows(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows, or all when there are fewer, for rows that have no label. A row is
    chosen by the hash of ``key``, so the choice does not depend on partitioning either."""
    share = int(min(1.0, limit / max(rows.count(), 1)) * _SHARES)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_SHARES)) < share)

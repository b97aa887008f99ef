"""Training sequences without padding, by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are the powers of two that add up to
its length, the longest first and none above ``longest``. Every piece is a sequence of its
own, so no sequence crosses documents, and sequences of one length are batched together.

Every document ends with ``end_id``, so null and empty texts are one sequence of length 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.bpe import ID_BYTES, encode_column

LONGEST = 2048


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 1, longest: int = LONGEST) -> DataFrame:
    """One row per piece: ``key``, ``start`` and ``length`` in the document's ids,
    ``doc_tokens``, ``sequence_id``, ``offset`` (0) and ``ids``, little-endian unsigned
    32-bit. ``longest`` must be a power of two."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    end = F.lit(bytearray(end_id.to_bytes(ID_BYTES, "little")))
    coded = docs.select(F.col(key).alias("key"), encode_column(text, tokenizer).alias("text_ids")).select(
        "key", F.concat("text_ids", end).alias("all_ids")
    )
    n = (F.length("all_ids") / ID_BYTES).cast("bigint")
    whole = F.transform(F.sequence(F.lit(0), F.floor(n / longest)), lambda i: i * longest)
    # The last element of ``whole`` is where the remainder starts; its binary digits follow.
    pieces = F.transform(
        F.slice(whole, 1, F.size(whole) - 1), lambda at: F.struct(at.alias("start"), F.lit(longest).cast("bigint").alias("length"))
    )
    size = longest // 2
    while size:
        has = n.bitwiseAND(F.lit(size).cast("bigint")) > 0
        digit = F.struct((n - n % (2 * size)).alias("start"), F.lit(size).cast("bigint").alias("length"))
        pieces = F.concat(pieces, F.when(has, F.array(digit)).otherwise(F.slice(F.array(digit), 1, 0)))
        size //= 2
    cut = coded.select("key", "all_ids", n.alias("doc_tokens"), F.explode(pieces).alias("piece"))
    return cut.select(
        F.col("key").alias(key),
        "piece.start",
        "piece.length",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        F.expr(f"substring(all_ids, cast(piece.start * {ID_BYTES} + 1 as int), cast(piece.length * {ID_BYTES} as int))").alias("ids"),
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, for batches of equal lengths."""
    packed.write.partitionBy("length").parquet(path)

"""Grouping of spelling variants by Bloom-guided neighbourhoods.

Two words are near when one inserted, deleted or replaced letter turns one into the other. A
rare word is taken for a variant of the most frequent near word, if that is much more frequent.

Every word generates its deletions and replacements. Blocked Bloom filters of the vocabulary,
one for each word length, tell at once that nearly all of them are no words. Only the rest is
shuffled to an exact join with the vocabulary, which removes the filters' errors. An insertion
is the other word's deletion, and each replacement is generated from one side only.

Words are runs of the letters A-Z, a-z and the code points U+00C0 to U+00FF; only A-Z count as
small letters. Null and empty texts have no words. A table without words gives an empty result."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.session import ensure_checkpoint_dir

#: Maps each Latin-1 byte to the letter it counts as, and what separates words to a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 192 or 97 <= b <= 122 else 32 for b in range(256))
#: Distinct words that a task counts before it hands them on.
_COUNTED = 200_000
#: Words per 64-bit block of a filter, each with up to four bits.
_WORDS_PER_BLOCK = 4
#: Generated edits held at once in one task, apart from very long words.
_CELLS = 100_000


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in seen]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for body in batch.column(0):
                seen.update((body.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(seen) > _COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _factors(length: int) -> np.ndarray:
    """One odd factor per place. A word's hash is the sum of its letters times their factors,
    so that the hash of an edited word follows from the hash of the word."""
    return _mixed(np.arange(1, length + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _filter_places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bits that it sets there."""
    mixed = _mixed(hashes)
    bits = np.zeros_like(mixed)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters (words x places) of all words of one length at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, _CELLS // int(length))
        for some in (rows[i : i + step] for i in range(0, len(rows), step)):
            letters = np.array([words[i] for i in some], f"U{length}").view(np.uint32).reshape(len(some), length)
            yield some, letters.astype(np.uint64)


def _as_words(letters: np.ndarray) -> list[str]:
    return np.ascontiguousarray(letters.astype(np.uint32)).view(f"U{letters.shape[1]}").ravel().tolist()


class _Filters:
    """Filters of some lengths: ``blocks`` is each length's number of blocks, ``parts`` holds
    the blocks from ``start`` on that this part of the filter consists of."""

    def __init__(self, blocks: dict[int, int], parts: dict[int, tuple[int, np.ndarray]], alphabet: list[int]):
        self.blocks, self.parts, self.alphabet = blocks, parts, alphabet

    def _may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        start, part = self.parts[length]
        block, bits = _filter_places(hashes, self.blocks[length])
        at = block.astype(np.int64) - start
        inside = (at >= 0) & (at < len(part))
        return inside & ((part[np.where(inside, at, 0)] & bits) == bits)

    def edits(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, list[str]]]:
        """Rows and edited words that may be in the vocabulary."""
        length = letters.shape[1]
        factors = _factors(length)
        own = letters * factors
        if length - 1 in self.parts:
            # Letters after the deleted one move one place forward.
            moved = np.zeros_like(own)
            moved[:, :-1] = letters[:, 1:] * factors[:-1]
            hashes = np.cumsum(own, axis=1) - own + np.cumsum(moved[:, ::-1], axis=1)[:, ::-1]
            new = np.ones(letters.shape, bool)  # of equal letters in a row only the first
            new[:, 1:] = letters[:, 1:] != letters[:, :-1]
            row, place = np.nonzero(new & self._may_hold(length - 1, hashes))
            if len(row):
                kept = np.arange(length) != place[:, None]
                yield row, _as_words(letters[row][kept].reshape(len(row), length - 1))
        if length in self.parts:
            total = own.sum(axis=1)
            for letter in self.alphabet:
                row, place = np.nonzero(letters < letter)
                if not len(row):
                    continue
                found = self._may_hold(length, total[row] + (np.uint64(letter) - letters[row, place]) * factors[place])
                row, place = row[found], place[found]
                if len(row):
                    edited = letters[row]
                    edited[np.arange(len(row)), place] = letter
                    yield row, _as_words(edited)


def _filter_blocks(words: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """The filters as a table of (length, block, bits)."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_pylist()):
                length = letters.shape[1]
                block, bits = _filter_places((letters * _factors(length)).sum(axis=1), blocks[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bits), length)), pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))],
                    names=["length", "block", "bits"],
                )

    found = words.select("word").mapInArrow(places, "length bigint, block bigint, bits bigint")
    return found.groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))


def _rounds(blocks: dict[int, int], most: int) -> Iterator[dict[int, tuple[int, int]]]:
    """Cut the filters into parts of at most ``most`` blocks together: length to (from, to)."""
    now, room = {}, most
    for length, n in sorted(blocks.items()):
        start = 0
        while start < n:
            stop = min(n, start + room)
            now[length] = start, stop
            room -= stop - start
            start = stop
            if not room:
                yield now
                now, room = {}, most
    if now:
        yield now


def near_words(words: DataFrame, filter_bytes: int = 64 << 20) -> DataFrame:
    """All pairs of near words in ``words`` (``word``, ``n``; each word once), one row per
    pair: ``a``, ``a_n``, ``b``, ``b_n``. Filters larger than ``filter_bytes`` are sent to the
    executors in several parts of that size, one after the other."""
    spark = words.sparkSession
    sizes = words.groupBy(F.length("word").alias("length")).count().collect()
    blocks = {r["length"]: r["count"] // _WORDS_PER_BLOCK + 1 for r in sizes if r["length"]}
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = sorted(ord(r["letter"]) for r in letters if r["letter"])
    table = _filter_blocks(words, blocks).checkpoint()
    schema = "a string, a_n bigint, b string"
    edits = spark.createDataFrame([], schema)
    for part in _rounds(blocks, max(1, filter_bytes // 8)):
        wanted = F.lit(False)
        for length, (start, stop) in part.items():
            wanted |= (F.col("length") == length) & (F.col("block") >= start) & (F.col("block") < stop)
        rows = table.where(wanted).toArrow()
        at, block, bits = (rows[c].to_numpy() for c in ("length", "block", "bits"))
        filters = {}
        for length, (start, stop) in part.items():
            filters[length] = start, np.zeros(stop - start, np.uint64)
            filters[length][1][block[at == length] - start] = bits[at == length].view(np.uint64)
        shared = spark.sparkContext.broadcast(_Filters(blocks, filters, alphabet))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, letters in _by_length(batch.column(0).to_pylist()):
                    for found, edited in shared.value.edits(letters):
                        own = batch.take(pa.array(rows[found]))
                        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(edited, pa.string())], names=["a", "a_n", "b"])

        edits = edits.unionByName(words.select("word", "n").mapInArrow(probe, schema))
    return edits.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b").select("a", "a_n", "b", "b_n")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles how far every
    word has followed its chain, until it covers ``steps``."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return reached


def group_variants(
    counts: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, filter_bytes: int = 64 << 20
) -> DataFrame:
    """One row per word of ``counts`` (``word``, ``n``) with at least ``min_length`` letters
    and ``min_count`` occurrences: its ``form`` (the most frequent near word, ties to the
    first in code-point order, if at least ``ratio`` times as frequent as the word), the
    ``root`` at the end of the chain of forms, ``n``, ``n_near`` and ``form_n``."""
    if ratio < 2:
        raise ValueError("ratio must be 2 at least, so that chains of forms end")
    ensure_checkpoint_dir(counts.sparkSession)
    words = counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n").checkpoint()
    pairs = near_words(words, filter_bytes)
    seen_from = lambda a, b: F.struct(F.col(a).alias("word"), (-F.col(f"{b}_n")).alias("m"), F.col(b).alias("near"))
    near = (
        pairs.select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct("m", "near")).alias("best"))
    )
    found = words.join(near, "word", "left").withColumn("form_n", F.when(-F.col("best.m") >= ratio * F.col("n"), -F.col("best.m")))
    found = found.select(
        "word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    ).checkpoint()
    # Each step along a chain multiplies the occurrences by ``ratio``.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null"), int(math.log(most, ratio)) + 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

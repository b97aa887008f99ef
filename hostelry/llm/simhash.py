"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; a bit is set where more than half of the text's word shingles have
it set in their hash. Two documents are linked when their fingerprints differ in at most
``max_distance`` bits, and linked documents form groups.

Links are found by the generalised pigeonhole principle. Correlated bits are grouped into
parts, and each part gets its own threshold such that any two close fingerprints agree on at
least one part within that part's threshold. Dynamic programming picks the thresholds that
make the fewest rows and candidates, from bit statistics of all fingerprints. Every candidate
is then verified on all bits.

Null texts and texts without a word have fingerprint zero and are linked like any other."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.functions.components import connected_components
from hostelry.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
BLOCK = 2048
_HASHES_AT_ONCE = 1 << 15
#: What a row that is shuffled costs, in comparisons of two fingerprints.
_ROW_COST = 200.0


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text. Letters A-Z count as lower case, words end at ASCII white
    space, and a text with fewer words than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, total, ones = xxhash.xxh64_intdigest, 0, np.zeros(BITS, np.int64)
    while hashes := [digest(s, SEED) for s in map(b" ".join, itertools.islice(runs, _HASHES_AT_ONCE))]:
        raw = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(raw, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        if len(hashes) < _HASHES_AT_ONCE or len(words) < shingle:
            break
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


def fingerprint_column(text: str, shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return compute(F.col(text))


@dataclass(frozen=True)
class Part:
    """Some of the bits, and in how many of them two fingerprints may differ here."""

    bits: tuple[int, ...]
    threshold: int

    def probes(self) -> list[tuple[int, int]]:
        """(mask, flipped bits) of every key under which a fingerprint is looked up."""
        mask = sum(1 << b for b in self.bits)
        return [
            (mask, sum(1 << b for b in flipped))
            for size in range(self.threshold + 1)
            for flipped in itertools.combinations(self.bits, size)
        ]


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for every pair of bits, how many have both set."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        values = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "n"])

    rows = prints.mapInArrow(together, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect()
    values = np.zeros(BITS * BITS + 1)
    for r in rows:
        values[r["place"]] = r["n"]
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def _grouped_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Cut the bits into ``parts`` groups of near equal size, each grown from its strongest
    remaining pair by the bit most correlated with the group."""
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        group = [max(left, key=lambda b: (correlation[b, list(left - {b})].max(initial=0.0), -b))]
        left -= set(group)
        while len(group) < size:
            nearest = max(left, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(nearest)
            left.remove(nearest)
        groups.append(tuple(sorted(group)))
    return groups


def allocate(n: int, both: np.ndarray, max_distance: int) -> list[Part]:
    """Parts and thresholds of least estimated cost.

    With thresholds that add up to ``max_distance - parts + 1``, two fingerprints within
    ``max_distance`` cannot exceed the threshold in every part. A part at -1 is not probed."""
    n = max(n, 1)  # without any fingerprint all choices would cost the same
    p = np.diag(both) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    correlation = np.abs((both / n - np.outer(p, p)) / np.outer(spread, spread)).clip(0, 1)
    np.fill_diagonal(correlation, 1.0)
    agree = np.clip(p * p + (1 - p) ** 2, 0.5, 1 - 1e-9)
    best: tuple[float, list[Part]] | None = None
    for parts in range(1, max_distance + 2):
        # costs[total] = cheapest way to reach that sum of thresholds with the parts so far
        costs: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in _grouped_bits(correlation, parts):
            own = list(bits)
            independent = len(own) ** 2 / (correlation[np.ix_(own, own)] ** 2).sum()
            same = float(np.mean(np.log(agree[own])))
            options = {-1: 0.0}
            pairs = probes = 0.0
            for t in range(max_distance + 1):
                ways = float(len(list(itertools.combinations(own, t))))
                probes += ways
                differ = np.log1p(-np.exp(same)) - same
                pairs += ways * float(np.exp(independent * same + t * differ))
                options[t] = n * probes * _ROW_COST + n * n / 2.0 * min(pairs, 1.0)
            step: dict[int, tuple[float, list[Part]]] = {}
            for total, (cost, chosen) in costs.items():
                for t, extra in options.items():
                    if total + t not in step or cost + extra < step[total + t][0]:
                        step[total + t] = cost + extra, [*chosen, Part(bits, t)]
            costs = step
        found = costs.get(max_distance - parts + 1)
        if found and (best is None or found[0] < best[0]):
            best = found
    return [part for part in best[1] if part.threshold >= 0]


class _Forest:
    """Union-find that tells which links join two trees."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.setdefault(x, x)) != x:
            self.parent[x] = x = self.parent[up]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[a] = b
        return a != b


def _links_in_runs(runs: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that span the close fingerprints of each run (rows are sorted by run)."""
    links: list[tuple[int, int]] = []
    forest, here, apart = _Forest(), np.arange(len(runs)), 1
    while True:
        here = here[here + apart < len(runs)]
        here = here[runs[here] == runs[here + apart]]
        if not len(here):
            return links
        close = here[np.bitwise_count(prints[here] ^ prints[here + apart]) <= max_distance]
        ends = zip(nodes[close].tolist(), nodes[close + apart].tolist())
        links += [(a, b) for a, b in ends if forest.join(a, b)]
        apart += 1


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``prints (node, fp)``, one row for each distinct
    fingerprint, that connect all fingerprints within ``max_distance`` bits of each other.
    Inside a bucket only spanning links are returned, never all pairs. A bucket of more than
    ``BLOCK`` rows is cut into blocks and every pair of blocks is its own group."""
    parts = allocate(*bit_statistics(prints.select("fp")), max_distance)
    probes = [(i, mask, flips) for i, part in enumerate(parts) for mask, flips in part.probes()]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    literal = F.array(
        *[
            F.struct(F.lit(i).alias("part"), F.lit(signed(m)).cast("bigint").alias("mask"), F.lit(signed(f)).cast("bigint").alias("flips"))
            for i, m, f in probes
        ]
    )
    keyed = (
        prints.select("node", "fp", F.explode(literal).alias("p"))
        .select("node", "fp", "p.part", F.col("fp").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flips")).alias("key"))
    )
    large = (
        keyed.groupBy("part", "key").count().where(F.col("count") > BLOCK)
        .select("part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    blocked = (
        keyed.join(large, ["part", "key"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("part", "key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "fp", "node")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last run, which the next batch may continue
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
                held = rows if held is None else np.concatenate([held, rows])
            if held is None or not len(held):
                continue
            starts = np.flatnonzero(np.r_[True, (held[1:, :4] != held[:-1, :4]).any(axis=1)])
            cut = len(held) if batch is None else starts[-1]
            runs = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(held)]))
            links = _links_in_runs(runs[:cut], held[:cut, 4].view(np.uint64), held[:cut, 5], max_distance)
            held = held[cut:]
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    order = ["part", "key", "lo", "hi"]
    return blocked.repartition(*order).sortWithinPartitions(*order, "fp").mapInArrow(verify, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` (signed 64-bit) and
    ``component``, the smallest key of all documents linked to it directly or through
    others. ``key`` must be an integer. Rows that repeat a key share its group."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(key).alias("node"), fingerprint_column(text, shingle).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("node").alias("first")).checkpoint()
    links = fingerprint_links(prints.select(F.col("first").alias("node"), "fp"), max_distance)
    groups = connected_components(links).withColumnRenamed("node", "first")
    resolved = prints.join(groups, "first", "left").select("fp", F.coalesce("component", "first").alias("component"))
    return marked.join(resolved, "fp").select(F.col("node").alias(key), F.col("fp").alias("fingerprint"), "component")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents whose key is the smallest of their group."""
    found = near_duplicates(docs, key, text, shingle, max_distance)
    firsts = found.where(F.col(key) == F.col("component")).select(key).distinct()
    return docs.join(firsts, key, "left_semi")

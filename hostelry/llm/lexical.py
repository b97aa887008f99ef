"""Ranked lexical search over whole collections, by bag deduplication.

A score depends on a document only through its bag: how often it holds each term of the items
searched for, and its length norm. So documents are cut down to the items' vocabulary, equal
bags become one class, each class is scored once, and the best classes are expanded to their
documents in ascending key order.

A term is a run of digits, letters a to z (capitals count as small) and characters beyond
ASCII. A term's weight and a document's score are whole numbers, so that equal bags have
equal scores on every machine. Null and empty texts have no terms; an item without terms, or
whose terms no document holds, finds nothing. Rows of one item key are one item with all
their terms, copies counting once; repeated rows of documents are ranked each by itself."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostelry.session import ensure_checkpoint_dir

#: Maps each UTF-8 byte to the letter it counts as, and what separates terms to a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
#: Scores held at once in one task.
_CELLS = 2_000_000


def _terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


def _bags(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``key``, the number of terms, and the vocabulary's terms with their counts, in order."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for body in batch.column(1):
                words = _terms(body.as_py())
                bag = Counter(map(number, words))
                bag.pop(None, None)
                found = sorted(bag)
                terms += found
                counts += map(bag.__getitem__, found)
                lengths.append(len(words))
                sizes.append(len(terms))
            as_lists = lambda values: pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), as_lists(terms), as_lists(counts)],
                names=["key", "n", "terms", "counts"],
            )

    schema = T.StructType().add("key", docs.schema[key].dataType).add("n", "long")
    schema = schema.add("terms", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.IntegerType()))
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(count, schema)


class _Postings:
    """The items that hold each term, with the term's weight times its repeats there."""

    def __init__(self, items: list[Counter], weights: np.ndarray):
        rows = sorted((term, item, n) for item, bag in enumerate(items) for term, n in bag.items())
        terms, self.items, repeats = np.array(rows, np.int64).reshape(-1, 3).T
        self.weights = weights[terms] * repeats
        self.start = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.n_items = max(len(items), 1)

    def scores(self, documents: np.ndarray, terms: np.ndarray, shares: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` documents (rows) for all items (columns)."""
        begins = self.start[terms]
        lengths = self.start[terms + 1] - begins
        at = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        out = np.zeros(n * self.n_items, np.int64)
        np.add.at(out, np.repeat(documents, lengths) * self.n_items + self.items[at], self.weights[at] * np.repeat(shares, lengths))
        return out.reshape(n, self.n_items)


_ORDER = [("item", "ascending"), ("score", "descending"), ("first", "ascending")]


def _best(found: pa.Table, k: int) -> pa.Table:
    """The first ``k`` rows of each item, by score and then by smallest member."""
    found = found.take(pc.sort_indices(found, _ORDER, null_placement="at_start"))
    items = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(items)) - np.searchsorted(items, items) < k))


def _score_classes(classes: DataFrame, postings: _Postings, k: int) -> DataFrame:
    """Each task's best ``k`` classes for every item. Each class has a member at least, so no
    document of the final ``k`` belongs to any other class."""
    shared = classes.sparkSession.sparkContext.broadcast(postings)
    step = max(1, _CELLS // postings.n_items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: _Postings = shared.value
        best = None
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, len(whole), step)):
                norm, terms, counts, members = batch.columns
                n, sizes = len(batch), pc.list_value_length(terms).to_numpy()
                tf, m = counts.flatten().to_numpy().astype(np.int64), np.repeat(norm.to_numpy(), sizes)
                shares = 1_000_000_000 * tf // (1000 * tf + 8 * m)
                scores = known.scores(np.repeat(np.arange(n), sizes), terms.flatten().to_numpy(), shares, n)
                # Below the k-th largest score of this batch no class can be among the best.
                least = np.partition(scores, n - k, axis=0)[n - k] if n > k else np.zeros(known.n_items, np.int64)
                rows, items = np.nonzero(scores >= np.maximum(least, 1))
                kept = members.take(pa.array(rows))
                found = pa.table(
                    {"item": pa.array(items, pa.int32()), "score": scores[rows, items], "first": pc.list_element(kept, 0), "members": kept}
                )
                best = _best(found if best is None else pa.concat_tables([best, found]), k)
        if best is not None:
            yield from best.select(["item", "score", "members"]).combine_chunks().to_batches()

    schema = T.StructType().add("item", "integer").add("score", "long").add("members", classes.schema["members"].dataType)
    return classes.mapInArrow(score, schema)


def _search_block(docs: DataFrame, items: DataFrame, k: int, key: str, text: str) -> DataFrame:
    """The best documents of items few enough to be held in every task."""
    spark = docs.sparkSession
    texts: dict = {}
    for row in items.collect():
        texts.setdefault(row["item_key"], Counter()).update(_terms(row["item_text"]))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    bags = _bags(docs, key, text, vocabulary).checkpoint()

    documents, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    postings = _Postings([Counter({vocabulary[t]: n for t, n in bag.items()}) for bag in texts.values()], weights)

    norm = F.expr(f"25 + (75 * n * {documents}L) div {max(length, 1)}L")
    bag = ["digest", "m", "terms", "counts"]
    # Hashes bring equal bags together, and the bags themselves are compared. Of a class only
    # the first k members can be among an item's best k documents.
    member = F.row_number().over(Window.partitionBy(*bag).orderBy("key"))
    classes = (
        bags.where(F.size("terms") > 0)
        .withColumn("m", norm)
        .withColumn("digest", F.xxhash64("m", "terms", "counts"))
        .withColumn("member", member)
        .where(F.col("member") <= k)
        .groupBy(*bag)
        .agg(F.array_sort(F.collect_list(F.struct("member", "key"))).alias("members"))
        .select("m", "terms", "counts", F.col("members.key").alias("members"))
    )
    best = _score_classes(classes, postings, k).select("item", "score", F.explode("members").alias("key"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    names = spark.createDataFrame(list(enumerate(texts)), T.StructType().add("item", "integer").add("item_key", items.schema["item_key"].dataType))
    return best.withColumn("rank", place).where(F.col("rank") <= k).join(names, "item").select("item_key", "rank", "key", "score")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item_key``, ``rank`` from 1,
    ``key`` and ``score`` above 0, equal scores by ascending key.

    Items are searched for in blocks of about ``block_bytes`` of text, each with one pass over
    the documents; only a block's items are held whole by the driver and the tasks."""
    ensure_checkpoint_dir(docs.sparkSession)
    wanted = items.select(F.col(item_key).alias("item_key"), F.col(item_text).alias("item_text")).where("item_text is not null").distinct()
    size = wanted.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = None
    for block in range(blocks):
        some = wanted.where(F.pmod(F.xxhash64("item_key"), F.lit(blocks)) == block) if blocks > 1 else wanted
        part = _search_block(docs, some, k, key, text)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item_key").alias(item_key), "rank", F.col("key").alias(key), "score")

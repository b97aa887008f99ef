"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then indexed under a leaf. A query
walks the tree best bin first: a priority queue holds the branches met so far, the nearest is
opened next, and the leaves come out in that order. How many leaves a query visits is
calibrated: the true neighbours of some queries are found by a full scan, and visits widen
until ``recall`` of them would have been met.

Vectors that are null or zero, hold a null or a number that is not finite, or have another
length than most, take no part. Equal scores go to the smaller id."""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.llm.samples import sampled_rows
from hostelry.session import ensure_checkpoint_dir

BRANCHES = 8
LEAF_SAMPLE = 40
#: Rows of a cell that one task compares with queries at a time; larger cells are cut.
BLOCK = 8192
_FOUND = "query_id bigint, vec_id bigint, score double, leaf int"


@dataclass
class Node:
    centre: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None  # of the children, one row each


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cluster(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """The cluster of each point after some rounds of k-means."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        label = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.array([points[label == c].mean(axis=0) if (label == c).any() else centres[c] for c in range(k)])
    return label


def build_tree(sample: np.ndarray, seed: int = 0) -> Node:
    rng, leaves = np.random.default_rng(seed), itertools.count()

    def grow(points: np.ndarray) -> Node:
        node = Node(points.mean(axis=0) if len(points) else np.zeros(sample.shape[1]))
        if len(points) > LEAF_SAMPLE:
            label = _cluster(points, BRANCHES, rng)
            groups = [points[label == c] for c in np.unique(label)]
            if len(groups) > 1:
                node.children = [grow(g) for g in groups]
                node.centres = np.array([c.centre for c in node.children])
                return node
        node.leaf = next(leaves)
        return node

    return grow(_unit(sample) if len(sample) else sample)


def leaves_of(root: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf under which each vector is indexed: the nearest child at every level."""
    out = np.zeros(len(vectors), np.int32)
    waiting = [(root, np.arange(len(vectors)))]
    unit = _unit(vectors) if len(vectors) else vectors
    while waiting:
        node, rows = waiting.pop()
        if not node.children:
            out[rows] = node.leaf
            continue
        nearest = (unit[rows] @ node.centres.T - (node.centres**2).sum(axis=1) / 2).argmax(axis=1)
        waiting += [(child, rows[nearest == i]) for i, child in enumerate(node.children) if (nearest == i).any()]
    return out


def best_bins_first(root: Node, query: np.ndarray) -> Iterator[int]:
    """The leaves, nearest branch first."""
    unit, order = query / np.linalg.norm(query), itertools.count()
    queue = [(0.0, next(order), root)]
    while queue:
        _, _, node = heapq.heappop(queue)
        if not node.children:
            yield node.leaf
            continue
        for child, away in zip(node.children, ((node.centres - unit) ** 2).sum(axis=1).tolist()):
            heapq.heappush(queue, (away, next(order), child))


def cells_of_leaves(root: Node, depth: int = 2) -> dict[int, int]:
    """Each leaf's cell: the leaves below one node ``depth`` levels down share a cell."""
    tops = [root]
    for _ in range(depth):
        tops = [below for node in tops for below in node.children or [node]]
    found, waiting = {}, list(enumerate(tops))
    while waiting:
        cell, node = waiting.pop()
        if not node.children:
            found[node.leaf] = cell
        waiting += [(cell, child) for child in node.children]
    return found


def _reached(scores: np.ndarray, k: int) -> float:
    """A score, close to the ``k``-th best, that at least ``k`` of ``scores`` reach: the ``k``-th
    best of the maxima of small groups, which are cheaper to sort out than all scores."""
    groups = len(scores) // 32
    best = scores[: groups * 32].reshape(32, groups).max(axis=0) if groups > k else scores
    return np.partition(best, -k)[-k] if len(best) > k else -np.inf


def nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    leaf: np.ndarray | None = None,
    visited: list[list[int]] | None = None,
) -> list[tuple[int, int, float]]:
    """``(query, id, cosine)`` of the ``k`` best vectors for each query, itself excepted.
    With ``visited``, a query meets only vectors whose ``leaf`` is among those it visits."""
    lengths, found = np.sqrt((vectors * vectors).sum(axis=1)), []
    units = (vectors / lengths[:, None]).T
    if visited is not None:
        leaf = leaf.astype(np.intp)
        hidden = np.empty(max(itertools.chain([leaf.max(initial=0)], *visited)) + 1)
    for start in range(0, len(queries), 64):
        block = queries[start : start + 64]
        rough = block @ units
        for i, (number, query, scores) in enumerate(zip(query_ids[start:].tolist(), block, rough), start):
            size = np.sqrt((query * query).sum())
            if visited is not None:
                hidden.fill(-np.inf)
                hidden[visited[i]] = 0
                scores += hidden[leaf]
            scores[ids == number] = -np.inf
            rows = np.flatnonzero((scores >= _reached(scores, k) - 1e-9 * size) & (scores > -np.inf))
            # Summed row by row, so that equal vectors get exactly equal scores.
            exact = (vectors[rows] * query).sum(axis=1) / (lengths[rows] * size)
            best = np.lexsort((ids[rows], -exact))[:k]
            found += [(number, int(ids[rows[b]]), float(exact[b])) for b in best]
    return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else np.zeros((0, 1))


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part."""
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.coalesce(fit, F.lit(False))
    )
    usual = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return valid.where(F.size("vector") == (usual["n"] if usual else 0))


def _top(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def search(
    rows: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    recall: float = 0.97,
    sample: int = 20_000,
    calibration: int = 256,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each row that
    satisfies ``is_query``. ``sample`` bounds the vectors that the tree is fitted on,
    ``calibration`` the queries whose true neighbours are looked up."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = usable_vectors(rows, key, vector)
    fitted = sampled_rows(vectors, "vec_id", sample).select("vector").toArrow()
    root = build_tree(_matrix(fitted.column(0)))
    cells = cells_of_leaves(root)
    tree = spark.sparkContext.broadcast(root)

    @F.arrow_udf("struct<leaf: int, cell: int>")
    def place(batch: pa.Array) -> pa.Array:
        leaf = leaves_of(tree.value, _matrix(batch))
        return pa.StructArray.from_arrays([pa.array(leaf), pa.array([cells[x] for x in leaf.tolist()], pa.int32())], names=["leaf", "cell"])

    indexed = vectors.select("vec_id", "vector", place("vector").alias("at")).select("vec_id", "vector", "at.*").checkpoint()
    queries = usable_vectors(rows.where(is_query), key, vector)
    sizes = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}
    tried = sampled_rows(queries, "vec_id", calibration).toArrow()
    visits = _calibrated_visits(indexed, tree, tried, k, recall)

    @F.arrow_udf("array<struct<cell: int, leaves: array<int>>>")
    def visited(batch: pa.Array) -> pa.Array:
        out = []
        for query in _matrix(batch):
            chosen, met = defaultdict(list), 0
            for visit, leaf in enumerate(best_bins_first(tree.value, query)):
                if visit >= visits and met > k:
                    break
                chosen[cells[leaf]].append(leaf)
                met += sizes.get(leaf, 0)
            out.append([{"cell": c, "leaves": leaves} for c, leaves in chosen.items()])
        return pa.array(out, pa.list_(pa.struct([("cell", pa.int32()), ("leaves", pa.list_(pa.int32()))])))

    # A query is sent once to each cell in which it visits leaves, not once to each leaf.
    calls = queries.withColumn("call", F.explode(visited("vector"))).select("vec_id", "vector", "call.*").checkpoint()
    # Both sides of a cell are cut into blocks, and every block of one side meets every
    # block of the other, so a crowded cell is many bounded groups.
    blocks = indexed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("v")).join(
        calls.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("q")), "cell"
    )
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = calls.join(blocks, "cell").withColumn("vb", spread("v")).select("cell", part("q").alias("qb"), "vb", "vec_id", "vector", "leaves")
    right = indexed.join(blocks, "cell").withColumn("qb", spread("q")).select("cell", "qb", part("v").alias("vb"), "vec_id", "vector", "leaf")

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            ids, names = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            leaf, visited = held["leaf"].to_numpy(), asked["leaves"].to_pylist()
            found = nearest(names, _matrix(asked["vector"]), ids, _matrix(held["vector"]), k, leaf, visited)
        a, b, c = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    group = ["cell", "qb", "vb"]
    found = left.groupBy(group).cogroup(right.groupBy(group)).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(indexed: DataFrame, tree, tried: pa.Table, k: int, recall: float) -> int:
    """The number of leaves after which ``recall`` of the true neighbours have been met."""
    names, queries = tried["vec_id"].to_numpy(), _matrix(tried["vector"])
    if not len(names):
        return 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaf = batch.column("vec_id").to_numpy(), batch.column("leaf").to_numpy()
            of = dict(zip(ids.tolist(), leaf.tolist()))
            found = nearest(names, queries, ids, _matrix(batch.column("vector")), k)
            a, b, c = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.float64()), pa.array(map(of.get, b), pa.int32())],
                names=["query_id", "vec_id", "score", "leaf"],
            )

    true = _top(indexed.mapInArrow(scan, _FOUND), k).select("query_id", "leaf").collect()
    place = {n: {leaf: i for i, leaf in enumerate(best_bins_first(tree.value, q), 1)} for n, q in zip(names.tolist(), queries)}
    needed = sorted(place[r["query_id"]][r["leaf"]] for r in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)] if needed else 1

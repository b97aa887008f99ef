"""Sharding, fingerprints, chat formatting and neighbours against plain Python."""

import functools
import random
import re
import struct
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from hostelry.llm import chat, neighbours, order_minhash, sharding
from hostelry.llm.samples import sampled_rows


def test_shards_are_equal_gapless_and_whole(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    rows = sharding.shuffle_into_shards(docs, 10, partitions=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes.values()) == {100, 101} and len(sizes) == 10
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    repeated = spark.createDataFrame([(1, None)] * 25, "doc_id long, text string")
    assert sharding.shuffle_into_shards(repeated, 4).count() == 25
    assert sharding.shuffle_into_shards(repeated.limit(0), 4).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = random.Random(3)
    drawn = np.array([sharding.hypergeometric(rng, 300, 700, 100) for _ in range(4000)])
    assert abs(drawn.mean() - 30) < 0.4
    assert abs(drawn.var() - 100 * 0.3 * 0.7 * 900 / 999) < 1.5


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(5000)}" for _ in range(600)]
    texts = {
        "same": words, "edited": words[:400] + [f"v{i}" for i in range(200)],
        "swapped": words[300:] + words[:300], "other": [f"u{i}" for i in range(600)], "repeated": words * 2,
    }
    base = order_minhash.order_minhash(F.lit(" ".join(words)))
    rows = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()] + [("null", None), ("empty", "")], "k string, t string")
    prints = rows.select("k", order_minhash.order_minhash(F.col("t")).alias("p"), base.alias("b"))
    near = {r.k: (r.n, r.p) for r in prints.select("k", "p", order_minhash.likeness(F.col("p"), F.col("b")).alias("n")).collect()}
    assert near["same"][0] == 1.0 and near["other"][0] == 0.0 and near["null"] == near["empty"]
    assert 0.1 < near["edited"][0] < near["same"][0] and near["swapped"][0] < 0.9 and near["repeated"][0] < 0.9


def _plain_fingerprint(text):
    """The cells of a text, computed step by step with dictionaries and lists."""
    words = []
    for word in re.split(r"[ \t\n\v\f\r]+", text or ""):
        n = order_minhash.RUN
        words += [word[i : i + n] for i in range(len(word) - n + 1)] if len(word) > order_minhash.LONGEST_WORD else [word]
    chained = lambda values: functools.reduce(lambda seed, v: xxhash.xxh64_intdigest(v, seed), values, 42)
    high = lambda h: (h - (h >> 63 << 64)) >> 26  # signed, without the bits that hold the place
    as_long = lambda n: struct.pack("<q", n)
    seen, cells = Counter(), {}
    for place, pair in enumerate(zip(words, words[1:] + [None])):
        content = high(chained([w.encode() for w in pair if w is not None]))
        numbered = high(chained([as_long(content), struct.pack("<i", seen[content])]))
        seen[content] += 1
        cells.setdefault(numbered >> 32, []).append((numbered, place))
    found = set()
    for cell, members in cells.items():
        in_order = sorted(sorted(members)[:2], key=lambda m: m[1])
        found.add((cell << 58 | chained([as_long(m) for m, _ in in_order]) >> 6) & (1 << 64) - 1)
    return {f"{v:016x}" for v in found}


def test_fingerprints_equal_a_plain_calculation(spark):
    rng = random.Random(8)
    # Made-up texts: repeated words, a word per line, a script without spaces, one long word.
    kana = "".join(chr(rng.randrange(0x3041, 0x3097)) for _ in range(900))
    texts = [
        None, "", "word", "a a a a a b a a", " two  spaces ", "one\nword\ton\r\neach line\n", kana, "x" * 3000, "x" * 24 + " " + "y" * 25,
        " ".join(rng.choice("abcdefgh") for _ in range(2000)), kana[:450] + "\u6f22" + kana[451:],
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", order_minhash.as_text(order_minhash.order_minhash(F.col("t"))).alias("p"))
    found = {r.i: {r.p[at : at + 16] for at in range(0, len(r.p), 16)} for r in rows.collect()}
    assert found == {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert len(found[6] & found[10]) > 0.8 * order_minhash.CELLS  # one letter of 900 was changed


def test_fingerprint_of_a_very_long_text(spark):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(300_000)), lambda i: i.cast("string")))
    likeness = order_minhash.likeness(order_minhash.order_minhash(text), order_minhash.order_minhash(F.concat(text, F.lit(" end"))))
    assert spark.range(1).select(likeness.alias("n")).first().n > 0.95


def test_best_branch_is_formatted_and_read_back(spark):
    # A made-up tree: the reply with the better mean score wins; a circle has no path.
    rows = [
        (1, 1, None, "user", "q </s>[INST] \\ <|x|>", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "<|/|>\n", 0.9),
        (1, 4, 3, "us|>er\\", None, 0.5), (1, 5, 4, "assistant", "end<", 0.5), (2, 1, 2, "user", "a", 0.0), (2, 2, 1, "user", "b", 0.0),
    ]
    messages = spark.createDataFrame(rows, "conv long, node long, parent long, role string, text string, score double")
    out = chat.format_paths(messages, chat.choose_paths(messages))
    read = out.select("conv", chat.read_turns(F.col("formatted")).alias("t"), chat.read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    found = read.collect()
    assert [r.conv for r in found] == [1]
    assert [tuple(t) for t in found[0].t] == [("user", "q </s>[INST] \\ <|x|>"), ("assistant", "<|/|>\n"), ("us|>er\\", ""), ("assistant", "end<")]
    assert found[0].l == "<|/|>\nend<"
    assert "</s>" not in out.first().formatted and "[INST]" not in out.first().formatted
    assert chat.format_paths(messages.limit(0), chat.choose_paths(messages.limit(0))).count() == 0


def test_long_paths_are_followed_from_leaf_to_root(spark):
    rng = random.Random(6)
    # Made-up trees of 1 to 70 messages: a chain in which some messages have a second answer.
    parents = {(c, n): n - 1 if n > 1 and rng.random() < 0.95 else max(n - 2, 0) or None for c, size in enumerate((1, 2, 3, 8, 9, 33, 70)) for n in range(1, size + 1)}
    rows = [(c, n, p, 0.0) for (c, n), p in parents.items()] + [(None, 1, None, 0.0)]
    messages = spark.createDataFrame(rows, "conv long, node long, parent long, score double")
    expected = set()
    for c, leaf in parents:
        if leaf not in {p for (d, _), p in parents.items() if d == c}:
            node, back = leaf, 0
            while node:
                expected.add((c, leaf, node, back))
                node, back = parents[c, node], back + 1
    found = [tuple(r) for r in chat.choose_paths(messages, branches=100).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)]
    data[100:400] = data[100]  # many exact copies
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    unit, hits = data / np.linalg.norm(data, axis=1, keepdims=True), 0
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert set(by_query) == set(range(0, 3000, 50))
    for q, got in by_query.items():
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:5]) & set(got))
    assert hits / (5 * len(by_query)) >= 0.9
    assert by_query[200] == [100, 101, 102, 103, 104]
    assert neighbours.search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert neighbours.search(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_vectors_are_sampled_by_key_alone(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "vec_id")
    drawn = {r.vec_id for r in sampled_rows(rows, "vec_id", 1000).collect()}
    assert 800 < len(drawn) < 1200
    assert drawn == {r.vec_id for r in sampled_rows(rows.repartition(7), "vec_id", 1000).collect()}
    assert sampled_rows(rows.where("vec_id < 50"), "vec_id", 1000).count() == 50
    assert sampled_rows(rows.limit(0), "vec_id", 1000).count() == 0


def test_compared_vectors_are_the_nearest_of_the_visited_leaves():
    rng = np.random.default_rng(8)
    vectors, leaf = rng.normal(size=(2000, 8)), rng.integers(0, 40, 2000)
    vectors[500:560] = vectors[3]  # exact copies: the smaller ids come first
    ids, unit = np.arange(2000), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    visited = [rng.choice(45, 6, replace=False).tolist() for _ in range(100)]
    for chosen in (None, visited):
        found = neighbours.nearest(ids[:100], vectors[:100], ids, vectors, 5, leaf, chosen)
        expected = []
        for q in range(100):
            met = [i for i in range(2000) if i != q and (chosen is None or leaf[i] in chosen[q])]
            expected += [(q, i) for i in sorted(met, key=lambda i: (-round(unit[i] @ unit[q], 12), i))[:5]]
        assert [(q, i) for q, i, _ in found] == expected

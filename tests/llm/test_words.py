"""Spelling variants, license scans and lexical search against plain Python. All texts are
made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hostelry.llm import lexical, licenses, spelling

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _variants(texts):
    counts = Counter(w.translate(SMALL) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    letters = set("".join(words))

    def edits(w):
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}

    near = {w: (edits(w) - {w}) & words.keys() for w in words}
    form = {}
    for w in words:
        n, best = min(((-words[x], x) for x in near[w]), default=(0, None))
        form[w] = best if best and -n >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("filter_bytes", [64 << 20, 48])
def test_variants_equal_generated_edits(spark, filter_bytes):
    rng = random.Random(1)
    bases = ["".join(rng.choice("abcé") for _ in range(rng.choice([7, 8, 9]))) for _ in range(12)]
    words = [w for w in bases for _ in range(rng.choice([3, 40, 500]))]
    for _ in range(700):
        w = rng.choice(bases)
        at = rng.randrange(len(w))
        words.append(w[:at] + rng.choice(["", "b", w[at] * 2, "É"]) + w[at + 1 :])
    # A chain of three forms, equal letters in a row, equally frequent neighbours, a very long word.
    words += ["aaaaaaaa"] * 2 + ["aaaaaaab"] * 20 + ["aaaaaabb"] * 200 + ["aaaaabbb"] * 2000 + ["aaaaaabc"] * 200 + ["x" * 3000] * 2 + ["x" * 3001] * 30
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]).upper() if i % 100 else "-".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "日本 123 ābcdefgh"]
    docs = spark.createDataFrame([(t, "kept apart") for t in texts], "text string, word string")
    found = spelling.group_variants(spelling.count_words(docs), filter_bytes=filter_bytes)
    assert {tuple(r) for r in found.collect()} == _variants(texts)


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("short",)], "text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0


def _places(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    phrase = phrase.split()
    return len(words), [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


def test_phrases_are_found_at_every_place(spark):
    rng = random.Random(2)
    parts = ["MIT", "license", "Apache", "general", "public", "licenses", "é", "7", "(c)"]
    texts = [rng.choice([" ", ".\n", "--"]).join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "...", "license", "İMIT license", "general public", "mit license " * 40_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (0, "MIT License", "x"), (None, "mit  LICENSE", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = licenses.scan(docs).select("doc_id", "n_words", F.filter("spans", lambda s: s["phrase"]).alias("s")).collect()
    got = Counter((r.doc_id, r.n_words, tuple(sorted((s.label, s.first) for s in r.s))) for r in found)
    want = Counter()
    for i, text, _ in rows:
        hits = [(label, at) for phrase, label in licenses.PHRASES.items() for at in _places(text, phrase)[1]]
        want[i, _places(text, "x")[0], tuple(sorted(hits))] += 1
    assert got == want
    assert licenses.scan(docs.limit(0)).count() == 0


def test_notices_are_found_with_changed_words_only_when_most_of_them_is_there(spark):
    notice = licenses.NOTICES["mit"].split()
    texts = {
        "whole": notice,
        "added and left out": notice[:10] + ["very", "own"] + notice[10:25] + notice[27:],
        "begun": notice[:15],
        "scattered": [w for i, n in enumerate(notice) for w in (n, *["word"] * (6 * (i % 3 == 2)))],
    }
    rows = [(k, "first words " + " ".join(v) + " last words") for k, v in texts.items()]
    found = {r.doc_id: r.spans for r in licenses.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert [(s.label, s.first, s.coverage) for s in found["whole"]] == [("mit", 2, 1.0)]
    assert found["whole"][0].last == 1 + _places(licenses.NOTICES["mit"], "x")[0]
    assert [s.label for s in found["added and left out"]] == ["mit"] and found["added and left out"][0].coverage < 1
    assert found["begun"] == [] and found["scattered"] == []


def _ranked(docs, items, k):
    terms = lambda t: [w.translate(SMALL) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    bags = [(i, Counter(terms(t))) for i, t in docs]
    filled, length = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    holding = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scored = []
        for i, b in bags:
            m = 25 + 75 * sum(b.values()) * filled // max(length, 1)
            weight = lambda w: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[w] + 1)))
            score = sum(weight(w) * (10**9 * b[w] // (1000 * b[w] + 8 * m)) for w in terms(text) if b[w])
            scored += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes,cells", [(4 << 20, 2_000_000), (60, 40)])
def test_ranking_equals_brute_force(spark, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical, "_CELLS", cells)
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma", "d4", "é", "É", "zeta", "eta"]
    docs = [(i, " ".join(rng.choices(words, range(1, 9), k=rng.randrange(12)))) for i in range(300)]
    docs += [(i, "alpha, BETA!") for i in range(900, 940)] + [(950, None), (951, ""), (952, "beta " * 30_000), (5, "alpha beta")]
    rng.shuffle(docs)
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 9)))) for i in range(12)] + [(20, None), (21, "unknown"), (22, "")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical.search(frame, wanted, k=10, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(docs, items.limit(0)).count() == 0
    assert lexical.search(docs.limit(0), items).count() == 0

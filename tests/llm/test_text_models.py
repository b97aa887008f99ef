"""Language, toxicity and near-duplicate operators on small made-up documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from hostelry.llm import language, simhash, toxicity

# Texts are invented for these tests.
ENGLISH = ["the house is near the river and the old bridge", "a small boat goes down the river in the morning"]
GERMAN = ["das haus steht an dem fluss und der alten brücke", "ein kleines boot fährt am morgen den fluss hinab"]


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [(t, "en") for t in ENGLISH * 3] + [(t, "de") for t in GERMAN * 3] + [(None, "en"), ("das", None)]
    return language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_known_words_unseen_words_and_texts_without_letters(spark, language_model):
    cases = {
        "the river": "en", "dem fluss": "de", "rivers bridges": "en", "brückenhaus": "de",
        "": "und", "12 ?!": "und", None: "und", "the house " * 30_000: "en",
    }
    docs = spark.createDataFrame([(t, "xx", "kept") for t in cases], "text string, lang string, lang_pred string")
    found = docs.select(language.predict_language(docs, language_model).alias("r")).select("r.*").collect()
    assert [r.lang_pred for r in found] == list(cases.values())
    assert all(0 <= r.score <= 1 for r in found)
    kept = language.keep_identified(docs, language_model)
    assert kept.columns == docs.columns
    assert {(r.text, r.lang, r.lang_pred) for r in kept.collect()} == {(t, x, "kept") for t, x in cases.items() if x != "und"}
    assert language.keep_identified(docs, language_model, min_score=1.1).count() == 0


def test_models_of_empty_tables_reject_and_accept_nothing_by_force(spark):
    nothing = spark.createDataFrame([], "text string, lang string, toxic int")
    docs = spark.createDataFrame([("some text",), (None,)], "text string")
    found = docs.select(language.predict_language(docs, language.fit_languages(nothing))["lang_pred"]).collect()
    assert [r[0] for r in found] == ["und", "und"]
    assert language.keep_identified(nothing, language.fit_languages(nothing)).count() == 0
    assert toxicity.drop_toxic(docs.limit(0), toxicity.fit_toxicity(nothing)).count() == 0


def test_toxicity_separates_unseen_documents(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]

    def doc(bad):
        body = rng.choices(words, k=60)
        for _ in range(4 * bad):
            body.insert(rng.randrange(60), rng.choice(["xoxerum", "xoxepat", "zutter"]))  # made-up insults
        return " ".join(body)

    train = spark.createDataFrame([(doc(i % 4 == 0), int(i % 4 == 0)) for i in range(800)], "text string, toxic int")
    model = toxicity.fit_toxicity(train)
    docs = spark.createDataFrame([(doc(i % 4 == 0), int(i % 4 == 0)) for i in range(200)] + [(None, 0), ("", 0)], "text string, toxic int")
    rows = docs.select("toxic", toxicity.toxicity_score(docs, model).alias("s")).collect()
    right = [r.toxic == (r.s >= toxicity.THRESHOLD) for r in rows]
    assert np.mean(right) > 0.95 and right[-1] and right[-2]


def _plain_ratio(word, classes):
    """The log-likelihood ratio of a word by the recursive formula, without tables."""

    def grams(words):
        out = Counter()
        for w, n in words.items():
            for i in range(1, len(w) + 2):
                out[f"^{w}$"[max(0, i - toxicity.ORDER + 1) : i + 1]] += n
        return out

    counts = [grams(c) for c in classes]

    def smoothed(table, gram, discount, backoff):
        rows = {g: n for g, n in table.items() if g[:-1] == gram[:-1]}
        if not rows:
            return backoff(gram)
        taken = {g: min(n, discount(g, sum(rows.values()))) for g, n in rows.items()}
        return (rows.get(gram, 0) - taken.get(gram, 0) + sum(taken.values()) * backoff(gram)) / sum(rows.values())

    def shared(gram, table):
        if not gram or not table:
            return 1 / 200
        shorter = Counter(g[1:] for g in table if len(g) > 1)
        return smoothed(table, gram, lambda g, n: toxicity.SHARED_DISCOUNT, lambda g: shared(g[1:], shorter))

    both = counts[0] + counts[1]
    discount = lambda g, n: toxicity.CLASS_DISCOUNT
    total = 0.0
    for i in range(1, len(word) + 2):
        gram = f"^{word}$"[max(0, i - toxicity.ORDER + 1) : i + 1]
        plain, bad = (smoothed(c, gram, discount, lambda g: shared(g, both)) for c in counts)
        total += math.log(bad / plain)
    return total


def test_toxicity_ratios_equal_the_plain_formula():
    rng = random.Random(7)
    words = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 7))) for _ in range(12)]
    classes = [{w: rng.randint(1, 60) for w in rng.sample(words, 8)} for _ in range(2)]
    model = toxicity.estimate(*classes)
    for word in [*words, "c", "abcab", "aaaaaaaaaa"]:
        assert model.word_ratio(word) == pytest.approx(_plain_ratio(word, classes), abs=1e-9)


def _groups(prints, distance):
    parent = dict(zip(prints, prints))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= distance and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {x: root(x) for x in prints}


@pytest.mark.parametrize("block", [4, 2048])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(2)
    prints = []
    for _ in range(60):
        base = rng.getrandbits(64)
        prints += [base] + [base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(rng.choice([0, 0, 3, 20]))]
    by_node = dict(enumerate(dict.fromkeys(prints)))
    signed = [(n, p - (1 << 64) if p >> 63 else p) for n, p in by_node.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "node long, fp long")).collect()
    assert all((by_node[r.a] ^ by_node[r.b]).bit_count() <= 3 for r in links)
    parent = {n: n for n in by_node}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        a, b = root(r.a), root(r.b)
        parent[max(a, b)] = min(a, b)
    assert {n: root(n) for n in by_node} == _groups(by_node, 3)


def test_near_duplicates_of_odd_texts(spark):
    texts = [None, "", " \n ", "A b", "a B", "one two three four", "One two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 5}
    assert {r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()} == {0, 3, 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0

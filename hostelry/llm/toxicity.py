"""Toxicity scores from class-conditional Kneser-Ney models.

Two character models, of toxic and of ordinary text, read each word. Both discount their own
counts and give the freed mass to one shared model of all labelled text, so an expression too
rare to tell the classes apart gets nearly the same likelihood from both. A document's
evidence is the log-likelihood ratio of its words per word, leaving out words whose ratio
lies within ``MARGIN``: those are as likely as the shared counts already say. A logistic
curve fitted on labelled documents that the models did not see turns it into a score.

Null and empty texts, and texts without a letter, have no evidence; their score is that of
evidence zero. Texts are read whole."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.llm.pieces import PieceScores
from hostelry.llm.samples import bounded_sample

ORDER = 6
CLASS_DISCOUNT = 3.0
SHARED_DISCOUNT = 0.75
MARGIN = 2.5
THRESHOLD = 0.3
_ALPHABET = 200
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """``ratios``: log-likelihood ratio of a character after its context, for pairs seen in
    training. ``unseen``: the ratio after a context for any other character."""

    ratios: dict[str, float]
    unseen: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def word_ratio(self, word: str) -> float:
        total = 0.0
        for context, gram in _steps(word):
            ratio = self.ratios.get(gram)
            total += self.unseen.get(context, 0.0) if ratio is None else ratio
        return total

    def score_piece(self, piece: str) -> tuple[float, int]:
        """Toxic evidence and number of words."""
        words = _WORD.findall(piece.lower())
        return sum(r for r in map(self.word_ratio, words) if r > MARGIN), len(words)

    def score(self, evidence: float, words: float) -> float:
        return 1.0 / (1.0 + math.exp(-self.slope * _feature(evidence / max(words, 1.0)) - self.offset))


def _steps(word: str) -> Iterator[tuple[str, str]]:
    """Each character with its context of up to ``ORDER - 1`` characters: (context, both)."""
    marked = f"^{word}$"
    for i in range(1, len(marked)):
        start = max(0, i - ORDER + 1)
        yield marked[start:i], marked[start : i + 1]


def _feature(evidence_per_word: float) -> float:
    return math.log(evidence_per_word + 0.01)


class _Counts:
    """Counts of characters by context, with the mass that a discount frees."""

    def __init__(self, grams: dict[str, float], discount: float):
        self.grams, self.discount = grams, discount
        self.total: dict[str, float] = defaultdict(float)
        self.freed: dict[str, float] = defaultdict(float)
        for gram, n in grams.items():
            self.total[gram[:-1]] += n
            self.freed[gram[:-1]] += min(n, discount)

    def smooth(self, gram: str, backoff: float) -> float:
        total = self.total.get(gram[:-1])
        if not total:
            return backoff
        own = max(self.grams.get(gram, 0.0) - self.discount, 0.0)
        return (own + self.freed[gram[:-1]] * backoff) / total


def _word_grams(words: dict[str, int]) -> Counter:
    grams: Counter = Counter()
    for word, n in words.items():
        for _, gram in _steps(word):
            grams[gram] += n
    return grams


def estimate(ordinary: dict[str, int], toxic: dict[str, int]) -> ToxicityModel:
    """The model, without its curve, from how many documents of each class hold each word."""
    classes = [_word_grams(ordinary), _word_grams(toxic)]
    grams = classes[0] + classes[1]
    levels = [_Counts(grams, SHARED_DISCOUNT)]
    while any(len(g) > 1 for g in grams):
        shorter: Counter = Counter(g[1:] for g in grams if len(g) > 1)  # in how many contexts, not how often
        levels.append(_Counts(shorter, SHARED_DISCOUNT))
        grams = shorter
    memo: dict[tuple[str, int], float] = {}

    def shared(gram: str, level: int) -> float:
        if not gram or level == len(levels):
            return 1.0 / _ALPHABET
        key = gram, level
        if key not in memo:
            memo[key] = levels[level].smooth(gram, shared(gram[1:], level + 1))
        return memo[key]

    plain, bad = (_Counts(c, CLASS_DISCOUNT) for c in classes)
    ratios = {}
    for gram in levels[0].grams:
        backoff = shared(gram, 0)
        ratios[gram] = math.log(bad.smooth(gram, backoff) / plain.smooth(gram, backoff))
    unseen = {}
    for context in plain.total.keys() | bad.total.keys():
        left = [c.freed[context] / c.total[context] if context in c.total else 1.0 for c in (bad, plain)]
        unseen[context] = math.log(left[0] / left[1])
    return ToxicityModel(ratios, unseen)


def fit_curve(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    beta, ridge = np.zeros(2), np.diag([0.01, 0.01])
    for _ in range(30):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        gradient = x.T @ (weights * (labels - p)) - ridge @ beta
        beta = beta + np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge, gradient)
    return max(float(beta[0]), 0.0), float(beta[1])


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", max_per_class: int = 2_000) -> ToxicityModel:
    """Learn from about ``max_per_class`` labelled documents of either class, or all when
    there are fewer, equal texts counting once: three quarters for the models, the rest for the curve, weighted to the
    classes' true shares. Rows without a text or a label teach nothing."""
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where(
        F.col("text").isNotNull() & F.col("toxic").isin(0, 1)
    )
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    # One class at a time, so that each choice is made before texts and labels are joined.
    of_class = lambda label: bounded_sample(rows.where(F.col("toxic") == label), "text", "toxic", max_per_class)
    sample = of_class(1).unionByName(of_class(0)).withColumn("for_curve", F.pmod(F.xxhash64(F.lit("curve"), "text"), F.lit(4)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for body, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.update((label, w) for w in set(_WORD.findall(body.lower())))
            labels, words = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int32()), pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())],
                names=["toxic", "word", "n"],
            )

    counted = (
        sample.where("not for_curve")
        .select("text", "toxic")
        .mapInArrow(count, "toxic int, word string, n bigint")
        .groupBy("toxic", "word")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    words: list[dict[str, int]] = [{}, {}]
    for label, word, n in counted.itertuples(index=False):
        words[label][word] = n
    model = estimate(*words)
    rest = sample.where("for_curve")
    measured = rest.select("toxic", _evidence(rest, model, "text").alias("e")).select("toxic", "e.*").toPandas()
    if measured["toxic"].nunique() < 2:
        return model
    labels = measured["toxic"].to_numpy(float)
    features = np.array([_feature(e / max(n, 1.0)) for e, n in zip(measured["evidence"], measured["words"])])
    weights = np.where(labels == 1, totals[1] / labels.sum(), totals[0] / (1 - labels).sum())
    slope, offset = fit_curve(features, labels, weights * len(labels) / weights.sum())
    return ToxicityModel(model.ratios, model.unseen, slope, offset)


def _evidence(docs: DataFrame, model: ToxicityModel, text: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<evidence: double, words: double, score: double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: ToxicityModel = shared.value
        pieces = PieceScores(known.score_piece, 2)
        for batch in batches:
            totals = np.array([pieces.total((v.as_py() or "").split()) for v in batch]).reshape(-1, 2)
            scores = [known.score(e, n) for e, n in totals]
            yield pa.StructArray.from_arrays(
                [pa.array(totals[:, 0]), pa.array(totals[:, 1]), pa.array(scores, pa.float64())],
                names=["evidence", "words", "score"],
            )

    return measure(F.col(text))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A column for ``docs``: from 0 to 1, higher where toxic is likelier."""
    return _evidence(docs, model, text)["score"]


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    return docs.where(toxicity_score(docs, model, text) < THRESHOLD)

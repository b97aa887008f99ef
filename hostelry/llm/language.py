"""Language identification by word-first backoff.

A known word is scored by its log frequency in each language. An unseen word falls back to
its character n-grams, the longest length first, and to shorter ones only when none of the
longer is known. A document's language is the one with the largest total.

Texts that are null, empty or without a letter get the language ``und`` and score 0. Equal
totals go to the alphabetically first language. Texts are read whole, whatever their length.
Repeated rows get equal predictions, and other columns play no part."""

from __future__ import annotations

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

UNDETERMINED = "und"
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
_RESULT = "struct<lang_pred: string, score: double, evidence: bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language, in the order of ``languages``: of known words, and of
    character n-grams of 1 to ``LONGEST_GRAM`` characters with ``^`` and ``$`` at word ends."""

    languages: tuple[str, ...]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def score_word(self, word: str) -> np.ndarray | None:
        known = self.words.get(word)
        if known is not None:
            return known
        for size in range(LONGEST_GRAM, 0, -1):
            found = [self.grams[g] for g in _grams(word, size) if g in self.grams]
            if found:
                return np.mean(found, axis=0)
        return None

    def score_piece(self, piece: str) -> np.ndarray:
        """Summed log frequencies of the piece's words, then the number of words with any
        evidence, then the number of words."""
        out = np.zeros(len(self.languages) + 2)
        for word in _WORD.findall(piece.lower()):
            if not any(map(str.isalpha, word)):
                continue
            out[-1] += 1
            scores = self.score_word(word)
            if scores is not None:
                out[:-2] += scores
                out[-2] += 1
        return out


def _grams(word: str, size: int) -> list[str]:
    marked = word if size == 1 else f"^{word}$"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Add-one-half smoothed log frequencies per language."""
    if not counts:
        return {}
    table = np.array(list(counts.values())) + 0.5
    logs = np.log(table / table.sum(axis=0))
    return dict(zip(counts, logs))


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", max_per_language: int = 1_500, min_count: int = 2
) -> LanguageModel:
    """Learn from about ``max_per_language`` labelled documents of each language, or all when
    there are fewer, equal texts counting once. Words seen fewer than
    ``min_count`` times are left to the n-grams."""
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for body, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.update((name, w) for w in _WORD.findall(body.lower()))
            names, words = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())],
                names=["lang", "word", "n"],
            )

    rows = (
        bounded_sample(labelled, "text", "lang", max_per_language)
        .mapInArrow(count, "lang string, word string, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(rows["lang"].unique()))
    place = {name: i for i, name in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for name, word, n in rows.itertuples(index=False):
        words[word][place[name]] += n
    by_size: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(LONGEST_GRAM)]
    for word, n in words.items():
        for size in range(1, LONGEST_GRAM + 1):
            for gram in _grams(word, size):
                by_size[size - 1][gram] += n
    grams: dict[str, np.ndarray] = {}
    for table in by_size:
        grams.update(_log_frequencies(table))
    kept = {w: n for w, n in _log_frequencies(words).items() if words[w].sum() >= min_count}
    return LanguageModel(languages, kept, grams)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column for ``docs``: ``lang_pred``, ``score`` (the posterior of that
    language, all languages being equally likely beforehand) and ``evidence`` (how many of
    the text's words, or parts of them, the model knows)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: LanguageModel = shared.value
        names = known.languages
        pieces = PieceScores(known.score_piece, len(names) + 2)
        for batch in batches:
            best, scores, evidence = [], [], []
            for value in batch:
                total = pieces.total((value.as_py() or "").split())
                if not names or not total[-1]:
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    evidence.append(0)
                    continue
                likely = int(total[:-2].argmax())
                best.append(names[likely])
                scores.append(1.0 / float(np.exp(total[:-2] - total[likely]).sum()))
                evidence.append(int(total[-2]))
            yield pa.StructArray.from_arrays(
                [pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(evidence, pa.int64())],
                names=["lang_pred", "score", "evidence"],
            )

    # So marked, the texts are read once, even where several expressions use the result.
    return predict.asNondeterministic()(F.col(text))


def keep_identified(
    docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang", min_score: float = 0.5
) -> DataFrame:
    """Keep the documents for which one language is found with at least ``min_score``, and set
    ``lang`` to it. Texts of words and letter sequences that the model has never seen go."""
    found = docs.withColumn("_found", predict_language(docs, model, text))
    kept = found.where((F.col("_found.evidence") > 0) & (F.col("_found.score") >= min_score))
    return kept.withColumn(lang, F.col("_found.lang_pred")).drop("_found")

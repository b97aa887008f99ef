"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece inside a word, and dynamic programming
carries the best score and its number of pieces from character to character. Of two equally
good ways to reach a place the one whose last piece starts earlier wins, as in the tokenizer
libraries. Characters that no piece covers count as their UTF-8 bytes.

No piece goes on after a space or holds a newline, so words are counted apart and each
distinct word once per worker. Null and empty texts have no tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hostelry.llm.pieces import PieceScores

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
_WITH_SPACES = re.compile(r"\n[^ \n]*| +[^ \n]*")


class UnigramCounter:
    """Counts the pieces of the best segmentation under the given scores."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in scores):
            raise ValueError("a piece spans two words, so words cannot be counted apart")
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count(self, word: str) -> int:
        """The number of pieces of a word whose spaces are written as ``SPACE``."""
        best, pieces = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for end, letter in enumerate(word, 1):
            top, number, single = None, 0, False
            while match is not None and match[0] == end - 1:  # longest first
                size, score = match[1]
                total = best[end - size] + score
                if top is None or total > top:
                    top, number = total, pieces[end - size] + 1
                single = single or size == 1
                match = next(matches, None)
            if not single:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, number = total, pieces[end - 1] + len(letter.encode("utf-8", "surrogatepass"))
            best[end], pieces[end] = top, number
        return pieces[-1]

    def count_part(self, part: str) -> tuple[int]:
        """A newline and the word after it, or a word after one space (not written)."""
        if part.startswith("\n"):
            return (1 + self.count(part[1:]),)
        return (self.count(SPACE + part.replace(" ", SPACE)),)


def parts(text: str) -> list[str]:
    """The text cut before each newline and each run of spaces, without the first space of
    a run. A text begins as if a space stood before it."""
    if not text:
        return []
    if text[0] == " " or "  " in text:
        return [p if p[0] == "\n" else p[1:] for p in _WITH_SPACES.findall(f" {text}")]
    return text.replace("\n", " \n").split(" ")


def piece_scores(path: str) -> dict[str, float]:
    """The pieces and scores of a SentencePiece file, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    plain = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in plain}


@lru_cache(maxsize=2)
def counts_of(path: str) -> PieceScores:
    """One table of counted words per file and worker."""
    return PieceScores(UnigramCounter(piece_scores(path)).count_part, 1)


def token_count_column(text: str, path: str) -> Column:
    """The number of tokens of each text."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = counts_of(path)
        for batch in batches:
            yield pa.array((int(table.total(parts(v.as_py() or ""))[0]) for v in batch), pa.int64())

    return count(F.col(text))

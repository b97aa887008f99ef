"""Per-piece scores of texts, each distinct piece computed once per worker.

A *piece* is a run of characters between white space. Scores that add up over pieces (log
likelihoods, token counts) need the expensive work only for pieces not seen before; the
rest is one dictionary lookup each."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


class PieceScores(dict):
    """Maps a piece to its row in ``values``. ``limit`` bounds the memory: beyond it the
    table starts afresh before the next text."""

    def __init__(self, score: Callable[[str], Iterable[float]], width: int, limit: int = 400_000):
        super().__init__()
        self.score, self.limit = score, limit
        self.values = np.zeros((1024, width))

    def __missing__(self, piece: str) -> int:
        row = len(self)
        if row == len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.values[row] = self.score(piece)
        self[piece] = row
        return row

    def total(self, pieces: list[str]) -> np.ndarray:
        """The summed score of ``pieces``; zeros when there are none."""
        if len(self) > self.limit:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        return self.values[rows].sum(axis=0)

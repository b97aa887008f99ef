"""Byte-pair encoding and decoding with a public tokenizer file.

The distinct words of a batch are merged together. An index maps every mergeable pair to all
its positions; the pair with the lowest rank is applied everywhere at once, and the pairs
that its neighbours form then enter the index. A word is merged once per worker; after that
its ids come from a table.

Ids are returned as little-endian unsigned 32-bit integers in one binary value per text, the
form in which training jobs read them. Null texts count as empty and have no ids. The names
of special tokens in a text become their ids, as the tokenizer file demands."""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ID_BYTES = 4
#: Texts of only these characters are normalised by lower-casing and splitting at white space.
_PLAIN = re.compile(r"[^\t\n\r -~\xa1-\xac\xae-\xff]")
#: Beyond so many pieces a worker's table starts afresh, which bounds its memory.
_CACHED_PIECES = 300_000
#: Texts encoded together, which bounds what their new words take while they are merged.
_TOGETHER = 500


class PairMerges:
    """The merge table of a tokenizer, applied to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.size = max(vocabulary.values()) + 1
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        if len(np.unique(self.merged)) != len(merges):
            raise ValueError("two merges make the same token, so ranks cannot be applied in ascending order")
        keys = left * self.size + right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self.pairs = list(zip(left.tolist(), right.tolist()))
        # The token of each byte, inside a word and at its end. Printable bytes are written as
        # themselves, the others as the code points from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        letters = [chr(b if b in shown else next(hidden)) for b in range(256)]
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + word_end] for c in letters], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it does not merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of_key[at], -1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids end."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        coded = [w.encode() for w in words]
        letters = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
        symbols = self.inner[letters]
        symbols[ends - 1] = self.last[letters[ends - 1]]
        following, preceding = np.arange(1, len(letters) + 1), np.arange(-1, len(letters) - 1)
        following[ends - 1] = -1
        preceding[np.r_[0, ends[:-1]]] = -1

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            """Enter the pairs that start at ``positions`` into the index."""
            ranks = self._ranks(symbols[positions], symbols[following[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for start, stop, rank in zip(starts, [*starts[1:], len(ranks)], ranks[starts].tolist()):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(positions[start:stop])

        add(np.flatnonzero(following >= 0))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            left, right = self.pairs[rank]
            at = at[(symbols[at] == left) & (following[at] >= 0)]
            at = at[symbols[following[at]] == right]
            if left == right:
                at = _without_overlaps(np.sort(at), following)
            if not len(at):
                continue
            new, gone = self.merged[rank], following[at]
            after = following[gone]
            symbols[at], symbols[gone] = new, -1
            following[at] = after
            preceding[after[after >= 0]] = at[after >= 0]
            before = preceding[at]
            before = before[before >= 0]
            add(np.concatenate([at[after >= 0], before[symbols[before] != new]]))
        alive = symbols >= 0
        return symbols[alive], np.cumsum(alive)[ends - 1]


def _without_overlaps(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of positions where each may be the next one's left neighbour, every other one of a
    chain, beginning with its first."""
    if not len(at):
        return at
    starts = np.r_[True, following[at[:-1]] != at[1:]]
    place = np.arange(len(at))
    return at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]


def _gathered(store: np.ndarray, start: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``store[start[r]:start[r + 1]]`` of all rows in a row, and their lengths."""
    begins = start[rows]
    lengths = start[rows + 1] - begins
    shift = begins - np.cumsum(lengths) + lengths
    return store[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


class _Numbers(dict):
    """Numbers new keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class WordEncoder:
    """Texts to ids. Each piece of text between white space is merged when first seen; its
    ids then lie in ``store`` from ``start`` on."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.tokenizer = Tokenizer.from_file(path)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = PairMerges(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        """Start afresh, with the special tokens as the first pieces. The space before their
        names tells them from ordinary pieces, which have none."""
        self.pieces = _Numbers((f" {name}", i) for i, name in enumerate(self.special))
        self.store = np.array([*self.special.values()], np.uint32)
        self.start = np.arange(len(self.store) + 1)

    def _rows(self, text: str) -> np.ndarray:
        """The numbers of the text's pieces."""
        found = []
        parts = [text] if self.at_special is None or "<" not in text else self.at_special.split(text)
        for i, part in enumerate(parts):
            if i % 2:
                found.append(f" {part}")
            elif _PLAIN.search(part) is None:
                found += part.lower().split()
            else:
                found += filter(None, self.tokenizer.normalizer.normalize_str(part).split(" "))
        return np.fromiter(map(self.pieces.__getitem__, found), np.int32, len(found))

    def _learn(self) -> None:
        """Merge the words of the pieces that have no ids yet, all together."""
        new = list(itertools.islice(self.pieces, len(self.start) - 1, None))
        if not new:
            return
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        words = _Numbers()
        order: list[int] = []
        counts = []
        for piece in new:
            if piece.isalpha():
                order.append(words[piece])
                counts.append(1)
            elif piece[-1] in ".,!?|" and piece[:-1].isalpha():
                order += words[piece[:-1]], words[piece[-1]]
                counts.append(2)
            else:
                some = [piece[a:b] for _, (a, b) in split(piece)]
                order += map(words.__getitem__, some)
                counts.append(len(some))
        ids, ends = self.merges.encode(list(words))
        starts = np.r_[0, ends]
        more, lengths = _gathered(ids, starts, np.array(order, np.int64))
        ends = np.r_[0, np.cumsum(lengths)][np.cumsum(counts)]
        self.start = np.concatenate([self.start, len(self.store) + ends])
        self.store = np.concatenate([self.store, more.astype(np.uint32)])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        for some in itertools.batched(texts, _TOGETHER):
            if len(self.pieces) > _CACHED_PIECES:
                self._forget()
            rows = [self._rows(text or "") for text in some]
            self._learn()
            for row in rows:
                yield _gathered(self.store, self.start, row)[0].astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per file and worker."""
    return WordEncoder(path)


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_column(text: str, path: str) -> Column:
    """The ids of each text, as binary."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(path)
        for batch in batches:
            yield pa.array(coder.encode(v.as_py() for v in batch), pa.binary())

    return encode(F.col(text))


@lru_cache(maxsize=2)
def token_names(path: str) -> list[str]:
    """The text of each id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    names = {i: name for name, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


def decode(ids: bytes, names: list[str]) -> str:
    """The tokens' names with a space between, as a tokenizer file without a decoder has it."""
    return " ".join(map(names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_column(ids: str, path: str) -> Column:
    """The text of each row of ids; null where the ids are null."""

    @F.arrow_udf("string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = token_names(path)
        for batch in batches:
            yield pa.array((None if v is None else decode(v, names) for v in batch.to_pylist()), pa.string())

    return read(F.col(ids))


def round_trip_column(text: str, path: str) -> Column:
    """A struct of each text's ``ids`` and the text ``decoded`` from them, in one step."""

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder, names = encoder(path), token_names(path)
        for batch in batches:
            ids = pa.array(coder.encode(v.as_py() for v in batch), pa.binary())
            decoded = pa.array((decode(v.as_py(), names) for v in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    return both(F.col(text))

"""Document fingerprints by Order MinHash, whose likeness follows edit distance.

A text's word pairs are numbered by occurrence, so repeated passages count, and hashed. The
hash values fall into ``CELLS`` equal ranges; in each, the two smallest are selected, put back
into text order and hashed together. Two texts agree in a cell when they share the same word
pairs in the same order. The likeness is the share of agreeing cells.

Words end at white space. Scripts without spaces, and long strings such as encoded data, would
make one word of a whole passage, so a word of more than ``LONGEST_WORD`` letters is replaced by
all its overlapping runs of ``RUN`` letters. An edit then changes only the runs it touches.

Null texts count as empty, and all empty texts have the same fingerprint. A text of one word is
that word. Repeated texts have equal fingerprints. Only the text is read, so further columns may
have any name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS = 64
LONGEST_WORD = 24
RUN = 6
#: The low bits of a value hold the place in the text, the others its hash. Beyond 2^26
#: words, places that differ by a multiple of that count as equal.
_PLACE_BITS = 26
_PLACES = (1 << _PLACE_BITS) - 1
_CELL_SHIFT = 64 - (CELLS.bit_length() - 1)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashed_at(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(place.cast("bigint").bitwiseAND(F.lit(_PLACES)))


def _words(text: Column) -> Column:
    """The words in text order, long ones as their overlapping runs of letters."""
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    runs = lambda w: F.regexp_extract_all(w, F.lit(f"(?=(.{{{RUN}}}))"), F.lit(1))
    is_long = lambda w: F.length(w) > LONGEST_WORD
    cut = lambda ws: F.flatten(F.transform(ws, lambda w: F.when(is_long(w), runs(w)).otherwise(F.array(w))))
    return _let(words, lambda ws: F.when(F.exists(ws, is_long), cut(ws)).otherwise(ws))


def _sorted_pairs(text: Column) -> Column:
    """Hash and place of every word with its successor, in order."""
    words = _words(text)
    pairs = _let(words, lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.xxhash64(a, b)))
    return F.array_sort(F.transform(pairs, _hashed_at))


def _occurrence(values: Column, value: Column, at: Column) -> Column:
    """How many equal hashes stand before ``at`` in the sorted ``values``, by bisection."""
    same = lambda i: F.shiftright(F.get(values, i), _PLACE_BITS) == F.shiftright(value, _PLACE_BITS)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(_PLACE_BITS))])
    before = F.aggregate(
        steps, F.lit(0), lambda n, step: F.when((at - n - step >= 0) & same(at - n - step), n + step).otherwise(n)
    )
    return F.when((at > 0) & same(at - 1), before).otherwise(F.lit(0))


def _numbered(values: Column) -> Column:
    """The pairs hashed again together with their occurrence numbers, in order."""
    return F.array_sort(
        F.transform(
            values,
            lambda v, i: _hashed_at(F.xxhash64(F.shiftright(v, _PLACE_BITS), _occurrence(values, v, i)), v),
        )
    )


def _cells(values: Column) -> Column:
    """One value per cell that has any: the cell in the high bits, then the hash of its two
    smallest members in text order."""
    cell = lambda v: F.shiftright(v, _CELL_SHIFT)
    place = lambda v: v.bitwiseAND(F.lit(_PLACES))
    content = lambda v: F.shiftright(v, _PLACE_BITS)

    def signature(v: Column, i: Column) -> Column:
        following = F.get(values, i + 1)
        pair = (
            F.when(following.isNull() | (cell(following) != cell(v)), F.xxhash64(content(v)))
            .when(place(v) <= place(following), F.xxhash64(content(v), content(following)))
            .otherwise(F.xxhash64(content(following), content(v)))
        )
        first = (i == 0) | (cell(F.get(values, i - 1)) != cell(v))
        return F.when(first, F.shiftleft(cell(v), _CELL_SHIFT).bitwiseOR(F.shiftrightunsigned(pair, 64 - _CELL_SHIFT)))

    return F.filter(F.transform(values, signature), lambda s: s.isNotNull())


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text: an array of at most ``CELLS`` integers, one per cell."""
    return _let(_sorted_pairs(text), lambda pairs: _let(_numbered(pairs), _cells))


def likeness(a: Column, b: Column) -> Column:
    """The share of agreeing cells among those that either fingerprint fills, 0 to 1."""
    cells = lambda x: F.transform(x, lambda v: F.shiftright(v, _CELL_SHIFT))
    either = F.size(F.array_union(cells(a), cells(b)))
    return F.size(F.array_intersect(a, b)) / either


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, 16 per cell."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lower(F.lpad(F.hex(v), 16, "0"))), "")

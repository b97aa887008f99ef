"""Stays as closed day intervals, and join keys that keep interval joins local.

A stay covers whole days. Joining stays only on the room would pair every stay of a room
with every other, and rooms are few while stays grow without bound. Instead every interval
is cut into fixed-width blocks of days, and joins use (room, block) as the equi-join key
with the interval test as a residual condition. A pair is counted once, in the first block
the two intervals share. Where intervals may be long, the blocks come in several widths and an
interval uses the narrowest at least as long as itself, so that it touches two at most; a day
looks for intervals in its block of every width. The calendar is bounded (a few thousand days), so the number of
distinct (room, day) or (room, arrival, departure) values stays bounded however many stays
there are; the heavy paths aggregate to those grains before they join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_DAYS = 32
#: Days per block: a month, a few years, and more than all dates there are.
BLOCK_WIDTHS = (BLOCK_DAYS, 1024, 1 << 23)


def day_number(col: Column) -> Column:
    return F.unix_date(col)


def block_of(col: Column) -> Column:
    return F.floor(day_number(col) / F.lit(BLOCK_DAYS)).cast("int")


def span_blocks(lo: Column, hi: Column) -> Column:
    """Blocks touched by the days between two dates, whichever of the two is earlier."""
    return F.sequence(block_of(F.least(lo, hi)), block_of(F.greatest(lo, hi)))


def _block(level: int, day: Column) -> Column:
    """A number for the day's block among the blocks of all widths."""
    return F.floor(day_number(day) / BLOCK_WIDTHS[level]) * len(BLOCK_WIDTHS) + level


def blocks_of_interval(lo: Column, hi: Column) -> Column:
    """The one or two blocks that hold the days from ``lo`` to ``hi``, however many."""
    both = [F.array(_block(level, lo), _block(level, hi)) for level in range(len(BLOCK_WIDTHS))]
    blocks = both[-1]
    for width, narrower in reversed(list(zip(BLOCK_WIDTHS, both[:-1]))):
        blocks = F.when(F.datediff(hi, lo) < width, narrower).otherwise(blocks)
    return F.array_distinct(blocks)


def blocks_of_day(day: Column) -> Column:
    """The blocks in which intervals holding this day are found, one of each width."""
    return F.array(*[_block(level, day) for level in range(len(BLOCK_WIDTHS))])


def contains_point(arrival: Column, departure: Column, day: Column) -> Column:
    return (arrival <= day) & (day <= departure)


def endpoints_clash(sa: Column, sd: Column, a: Column, d: Column) -> Column:
    """The standard availability test: the stored stay [sa, sd] contains the new arrival
    or the new departure, ends included. A new stay that strictly encloses it passes."""
    return contains_point(sa, sd, a) | contains_point(sa, sd, d)


def closed_clash(sa: Column, sd: Column, a: Column, d: Column) -> Column:
    """Corrected availability test: the closed intervals share at least one day."""
    return (a <= sd) & (d >= sa)


CLASH = {"endpoints": endpoints_clash, "closed": closed_clash}

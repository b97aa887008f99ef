"""Stay changes taken in order equal a plain walk over all stays, wherever batches are cut."""

import datetime as dt
import os
import random
from decimal import Decimal

import pandas as pd
import pytest

from hostelry.operators import changes
from tests.helpers import d

SENT = dt.datetime(2029, 1, 1)


def _one_at_a_time(stays, rows, as_of):
    place = {s[0]: (s[2], s[3], s[4]) for s in stays}
    out = {}
    for seq, _, rid, room, arrival, departure, pay in sorted(rows):
        failed = []
        if rid not in place:
            failed.append("unknown_reservation")
        if pay not in ("CASH", "CARD"):
            failed.append("domain")
        if not arrival < departure:
            failed.append("date_order")
        if room not in (1001, 1002, 1003):
            failed.append("unknown_suite")
        if room == 1003:
            failed.append("unpriced")
        if min(arrival, departure) < as_of:
            failed.append("past_date")
        others = [(a, e) for i, (r, a, e) in place.items() if i != rid and r == room]
        if not failed and any(a <= arrival <= e or a <= departure <= e for a, e in others):
            failed.append("conflict")
        if not failed:
            place[rid] = room, arrival, departure
        out[seq] = ",".join(sorted(failed)) or None
    return out, place


def test_a_change_is_not_compared_with_every_stay_of_its_room():
    """Made-up stays of one room, each moved by a day."""
    compared = []

    class Day(dt.date):
        def __le__(self, other):
            compared.append(other)
            return super().__le__(other)

    day = lambda n: Day.fromordinal(d(1).toordinal() + n)
    stays = [("g", None, i, 1001, day(10 * i), day(10 * i + 2)) for i in range(300)]
    moves = [("g", i, i, 1001, day(10 * i + 1), day(10 * i + 3)) for i in range(300)]
    blocked = [("g", 300, 0, 1001, day(12), day(15)), ("g", 301, 0, 1001, day(5), day(8))]
    rows = pd.DataFrame([*stays, *moves, *blocked], columns=["_group", "seq", "id", *changes.PLACE])
    (accepted,) = changes._walk(iter([rows]))
    assert accepted["seq"].tolist() == [*range(300), 301]
    assert len(compared) <= 10 * len(moves)

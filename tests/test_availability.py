"""Free rooms and relocations against every room and every night."""

import datetime as dt
import random
from collections import defaultdict

from hostelry.operators import availability
from tests.helpers import booking, d, frame, hotel, stay

ROOMS = {1001: 1, 1002: 1, 1003: 1, 1004: 2, 1005: None, 1006: 2, 1007: 3}


def _random_hotel(spark, seed, count):
    rng = random.Random(seed)
    stays = []
    for i in range(count):
        start = d(1) + dt.timedelta(days=rng.randrange(60))
        room = rng.choice([1001] * 8 + [*ROOMS, 999])
        stays.append(stay(i, start, start + dt.timedelta(days=rng.randint(1, 7)), suite=room))
    stays.append(stay(count, d(20, 3), dt.date(9999, 12, 31), suite=1002))  # made-up stay without an end
    rng.shuffle(stays)
    return hotel(spark, stays=stays, suite=[(n, kind, 1) for n, kind in ROOMS.items()]), stays


def test_alternatives_are_the_rooms_free_on_all_days(spark):
    t, stays = _random_hotel(spark, 1, 90)
    rng = random.Random(2)
    rows = []
    for seq in range(200):
        start = d(1) + dt.timedelta(days=rng.randrange(-5, 80))
        rows.append(booking(seq, start, start + dt.timedelta(days=rng.randint(0, 9)), suite=rng.choice([*ROOMS, 999, None])))
    rows += [rows[3], booking(900, "31.02.2030", d(2)), booking(901, d(1), dt.date(9999, 12, 31))]
    taken = lambda room, a, e: any(s[2] == room and s[3] <= e and s[4] >= a for s in stays)
    want = {}
    for seq, _, _, room, a, e, _ in rows:
        if room is None or a == "31.02.2030" or not a < e or not taken(room, dt.date.fromisoformat(a), dt.date.fromisoformat(e)):
            continue
        kind = ROOMS.get(room)
        want[seq] = {n for n, k in ROOMS.items() if kind and k == kind and not taken(n, dt.date.fromisoformat(a), dt.date.fromisoformat(e))}
    found = availability.alternative_suites(frame(spark, "booking_batch", rows), t.reservation, t.suite).collect()
    assert len(found) == len(want) and {r.seq for r in found} == want.keys()
    for r in found:
        assert r.free_suites == len(want[r.seq])
        assert r.offered_suite in want[r.seq] if want[r.seq] else r.offered_suite is None
    assert any(want.values()) and not all(want.values())


def test_relocated_stays_share_no_night_and_none_is_left_while_a_room_is_free(spark):
    t, stays = _random_hotel(spark, 3, 120)
    moves = {r.id: r.new_suite_number for r in availability.relocate_double_bookings(t.reservation, t.suite).collect()}
    clash = lambda s, o: s[3] < o[4] and o[3] < s[4]
    keeps = []
    for s in sorted(stays):
        if not any(o[2] == s[2] and clash(s, o) for o in keeps):
            keeps.append(s)
    by_id = {s[0]: s for s in stays}
    assert moves.keys() == by_id.keys() - {s[0] for s in keeps}
    rooms = defaultdict(list)
    for s in keeps:
        rooms[s[2]].append(s)
    for i, room in moves.items():
        if room is not None:
            assert ROOMS[room] == ROOMS[by_id[i][2]] and room != by_id[i][2]
            assert not any(clash(by_id[i], o) for o in rooms[room])
            rooms[room].append(by_id[i])
    left = [by_id[i] for i, room in moves.items() if room is None]
    assert 0 < len(left) < len(moves)
    for s in left:
        kind = ROOMS.get(s[2])
        assert all(any(clash(s, o) for o in rooms[n]) for n, k in ROOMS.items() if kind and k == kind)


def test_empty_tables(spark):
    t = hotel(spark)
    assert availability.relocate_double_bookings(t.reservation, t.suite).count() == 0
    assert availability.alternative_suites(frame(spark, "booking_batch", []), t.reservation, t.suite).count() == 0

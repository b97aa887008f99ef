"""The demand forecast against a plain count, and against a plain average."""

import datetime as dt
import random

import pytest

from hostelry.operators import demand
from hostelry.plans import reports
from hostelry.sources import load_tables
from tests.conftest import data_root
from tests.helpers import d, frame, stay

FIRST = d(1, 6)


def _nights(s):
    return [s[3] + dt.timedelta(days=i) for i in range((min(s[4], d(1, 1, 2031)) - s[3]).days)]


def test_forecast_counts_known_stays_and_expects_new_ones(spark):
    rng = random.Random(5)
    rooms = {1001: 1, 1002: 1, 1003: 2, 1004: None, 1005: 3}
    stays = []
    for i in range(300):
        start = d(1, 3) + dt.timedelta(days=rng.randrange(120))
        stays.append(stay(i, start, start + dt.timedelta(days=rng.choice([-1, 0, 1, 2, 5, 30])), suite=rng.choice([1001, 1001, 1002, 1003, 1004, 7])))
    stays.append(stay(900, d(1, 5), dt.date(9999, 12, 31), suite=1002))  # made-up stay without an end
    suite = frame(spark, "suite", [(n, kind, 1) for n, kind in rooms.items()])
    forecast = lambda rows: {
        (r.suite_type_id, r.night): r.expected_stays
        for r in demand.forecast_demand(frame(spark, "reservation", rows), suite, FIRST, nights=10, past_nights=50).collect()
    }
    found = forecast(stays)
    learned = [s for s in stays if s[3] < FIRST]
    past = [FIRST - dt.timedelta(days=i) for i in range(1, 51)]
    assert len(found) == 30 and found == forecast(learned)
    for (kind, night), expected in found.items():
        mine = [s for s in learned if rooms.get(s[2]) == kind]
        ahead = (night - FIRST).days
        staying = sum(night in _nights(s) for s in mine)
        younger = sum(n in past and (n - s[3]).days <= ahead for s in mine for n in _nights(s))
        assert expected == pytest.approx(staying + younger / 50)


def test_forecast_is_no_worse_than_an_average(spark):
    root, first = data_root("sf0.01"), dt.date(2026, 1, 1)
    t = load_tables(spark, root)
    kind = {r.suite_number: r.suite_type_id for r in t.suite.collect()}
    found = {(r.suite_type_id, r.night): r.expected_stays for r in reports.forecast_demand(spark, root).collect()}
    true, average = dict.fromkeys(found, 0), dict.fromkeys({k for k, _ in found}, 0.0)
    for r in t.reservation.collect():
        for i in range((r.departure - r.arrival).days):
            night, k = r.arrival + dt.timedelta(days=i), kind.get(r.suite_number)
            if (k, night) in true:
                true[k, night] += 1
            if k in average and r.arrival < first and 0 < (first - night).days <= 365:
                average[k] += 1 / 365
    error = lambda guess: sum(abs(guess(*key) - n) for key, n in true.items()) / len(true)
    assert error(lambda k, night: found[k, night]) <= error(lambda k, night: average[k])

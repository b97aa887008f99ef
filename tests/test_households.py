"""Households equal the connected components a plain union-find finds."""

import pytest

from hostelry.operators import reports
from hostelry.sources import read_table
from tests.conftest import data_root
from tests.helpers import d, hotel


def union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for passport, phone, email in rows:
        find(passport)
        for key in (("p", phone), ("e", email)):
            if key[1] is None:
                continue
            if key in owner:
                union(owner[key], passport)
            else:
                owner[key] = passport
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(members), len(members)) for members in groups.values() if len(members) > 1 for p in members}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_households_match_union_find(spark, sf):
    root = data_root(sf)
    client = read_table(spark, root, "client")
    rows = [tuple(r) for r in client.select("passport_number", "phone_number", "email").collect() if r[0] is not None]
    from hostelry.sources import load_tables

    got = {r.passport_number: (r.household, r.household_size) for r in reports.household_contacts(load_tables(spark, root)).collect()}
    assert got == union_find(rows)


def test_chain_of_shared_contacts(spark):
    # Made-up guests: A and B share a phone, B and C an email, D stands alone.
    t = hotel(spark, client=[
        ("A", "x", "y", d(1, 1, 1980), "s", "s", "+1", "a@example.com", None),
        ("B", "x", "y", d(1, 1, 1980), "s", "s", "+1", "b@example.com", None),
        ("C", "x", "y", d(1, 1, 1980), "s", "s", "+3", "b@example.com", None),
        ("D", "x", "y", d(1, 1, 1980), "s", "s", "+4", "d@example.com", None),
    ])
    got = {r.passport_number: (r.household, r.household_size) for r in reports.household_contacts(t).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3)}


def test_duplicate_registrations(spark):
    # Made-up guests: two passports share names and birth date, a third differs by birth date.
    t = hotel(spark, client=[
        ("P1", "Ann", "Test", d(1, 1, 1980), "s", "s", "+1", "a@example.com", None),
        ("P2", "Ann", "Test", d(1, 1, 1980), "s", "s", "+2", "b@example.com", None),
        ("P3", "Ann", "Test", d(2, 1, 1980), "s", "s", "+3", "c@example.com", None),
        ("P4", "ann", "Test", d(1, 1, 1980), "s", "s", "+4", "d@example.com", None),
    ])
    got = sorted((r.passport_number, r.passports) for r in reports.duplicate_guests(t).collect())
    assert got == [("P1", 2), ("P2", 2)]

"""Party register, profiles, committee people and constitution changes on made-up rows."""

import datetime as dt
import os
import random
import uuid
from functools import lru_cache

from berkas.operators import parties as P
from berkas.operators import revisions
from berkas.plans import parties as jobs
from berkas.plans.runs import open_state

REGISTRY = "id long, s3_party_name string, party_name string"


def test_spelling_variants_are_one_party(spark):
    registry = spark.createDataFrame([
        (1, "parti  a ", None), (2, "PARTI A", "Second"), (3, "Parti A", " "), (4, "Parti A", "Fourth"),
        (5, "Parti B", "B"), (6, "parti b", None), (7, "", "x"), (8, " ", None), (9, "Parti-A", None)], REGISTRY)
    keys = spark.createDataFrame([("Parti A/x.pdf",), ("PARTI A",), ("Parti A/",)], "object_key string")
    got = {r.id: tuple(r)[1:] for r in P.merged_registry(registry, keys).collect()}
    assert got == {i: (3, "Parti A", "Second") for i in (1, 2, 3, 4)} | {i: (5, "Parti B", "B") for i in (5, 6)} | {
        7: (7, "", "x"), 8: (8, " ", None), 9: (9, "Parti-A", None)}


def test_profiles_hold_the_latest_year(spark):
    routes = spark.createDataFrame([("p",), ("p",), ("q",), ("empty",)], "party_name string")
    details = spark.createDataFrame([("p", "New name", None)], "party_name string, current_name string, current_address string")
    members = spark.createDataFrame([
        ("p", 2019, "a", "old"), ("p", 2021, "b", "y"), ("p", 2021, "b", "y"), ("p", 2021, "a", "z"), ("p", None, "a", "undated"),
        ("q", None, "a", "undated")], "party_name string, year int, jawatan string, nama string")
    branches = spark.createDataFrame([("p", 2016, "n", "s", None)], "party_name string, year int, nama_cawangan string, alamat_cawangan string, state string")
    got = {r.party_name: tuple(r)[1:] for r in P.party_profiles(routes, details, members, branches).collect()}
    assert got == {
        "p": ("New name", None, 2021, [("a", "z"), ("b", "y")], 2016, [("n", "s", None)]),
        "q": (None, None, None, [("a", "undated")], None, []), "empty": (None, None, None, [], None, [])}


def test_people_with_misread_identities(spark):
    """A chain of single misread digits is one person; other names and two digits are not."""
    rows = [
        ("d1", "p", "700101-01-0001", "Ali  bin Abu"), ("d2", "q", "700101010002", "ali bin abu"), ("d3", "q", "700101010012", "ALI BIN\tABU"),
        ("d3", "r", "700101010012", "Someone"), ("d4", "r", "700101010112", "Someone"),
        ("d5", "p", "700101010003", "Other"), ("d5", "p", "900101010003", None), ("d5", "p", "900101010004", None),
        ("d6", "p", "12345", "Ali bin Abu"), ("d6", "p", None, "Ali bin Abu")]
    members = spark.createDataFrame(rows * 2, "doc_key string, party_name string, no_kp string, nama string")
    got = {r.person: tuple(r)[1:] for r in P.committee_people(members, lambda df: df.checkpoint()).collect()}
    alone = (1, ["p"], 1, 1)
    assert got == {"700101010001": (4, ["p", "q", "r"], 3, 4), "700101010003": alone, "900101010003": alone, "900101010004": alone}


def test_smallest_linked_follows_long_chains(spark):
    rng = random.Random(5)
    names = rng.sample(range(1000), 120)
    chains = [names[:90], names[90:]]
    links = [(a, b) if rng.random() < 0.5 else (b, a) for chain in chains for a, b in zip(chain, chain[1:])]
    found = P.smallest_linked(spark.createDataFrame(links, "a long, b long"), lambda df: df.checkpoint())
    assert {r.node: r.smallest for r in found.collect()} == {n: min(chain) for chain in chains for n in chain}


def is_part(part, whole):
    rest = iter(whole)
    return all(line in rest for line in part)


def test_changed_lines_against_all_subsequences():
    rng = random.Random(7)
    for _ in range(400):
        old, new = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))

        @lru_cache(None)
        def longest(i, j):
            if i == len(old) or j == len(new):
                return 0
            return max(longest(i + 1, j), longest(i, j + 1), longest(i + 1, j + 1) + 1 if old[i] == new[j] else 0)

        kept, added, removed = revisions.changed_lines(old, new)
        assert kept == longest(0, 0) == len(new) - len(added) == len(old) - len(removed)
        assert is_part(added, new) and is_part(removed, old)
        assert sorted(old + added) == sorted(new + removed)


def test_constitutions_are_compared_with_the_previous_filing(spark):
    texts = spark.createDataFrame([
        ("p/b", "p", "Tahun 2018", "Name\n\nRule  one\nRule two"), ("p/a", "p", "2020", "Name\nRule one\nRule 2\nRule 2"),
        ("p/c", "p", "lama", "Name"), ("q/a", "q", None, None)], "doc_key string, party_name string, year_directory string, text string")
    got = {r.doc_key: tuple(r)[2:] for r in revisions.constitution_changes(texts).collect()}
    assert got == {
        "p/c": (None, 0, 1, 0, ["Name"], []), "p/b": ("p/c", 1, 2, 0, ["Rule one", "Rule two"], []),
        "p/a": ("p/b", 2, 2, 1, ["Rule 2", "Rule 2"], ["Rule two"]), "q/a": (None, 0, 0, 0, [], [])}

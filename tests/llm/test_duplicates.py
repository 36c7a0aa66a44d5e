"""Exact and near duplicates against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from berkas.llm import exact_dedup

SCHEMA = "doc_id long, text string, source string, kept string, n int"


def table(spark, texts, parts=3):
    """Rows with the texts and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", 1) for i, t in texts], SCHEMA).repartition(parts, "doc_id")


def copies(seed=1):
    rng = random.Random(seed)
    texts = [None, "", "  \n", "a", " a", "a ", "a ", "A", "a b", "a\t\n b", "é" * 3000, "x " * 5000] + ["same words here"] * 40
    texts += ["".join(rng.choice("ab \n") for _ in range(rng.randrange(6))) for _ in range(150)]
    return list(enumerate(texts, start=10))


def test_exact_duplicates(spark):
    texts = copies()
    owners = {}
    for i, t in texts:
        owners.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(body.encode()).hexdigest()) for body, ids in owners.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()} == want
    left = exact_dedup.drop_exact_duplicates(table(spark, texts))
    assert left.columns == ["doc_id", "text", "source", "kept", "n"]
    assert {r.doc_id for r in left.collect()} == {ids[0] for ids in owners.values()}


def test_repeated_rows_and_missing_ids(spark):
    got = exact_dedup.exact_duplicates(table(spark, [(None, "a"), (3, "a"), (3, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, False), (3, 3, 3, True)]


@pytest.mark.parametrize("most_bytes", [1, 60, 10**9])
def test_tries_spill_by_subtree(most_bytes):
    rng = random.Random(most_bytes)
    rows = [(bytes(rng.choice(b"abc") for _ in range(rng.randrange(7))), i) for i in range(800)]
    want = {}
    for key, i in rows:
        want.setdefault(key, []).append(i)
    got = list(exact_dedup.equal_texts(rows, most_bytes))
    assert len(got) == len(want) and {k: sorted(v) for k, v in got} == want


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Every pair compared, then labels passed on until nothing changes."""
    sets, least = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {(i, len(sets[i]), least[i]) for i in sets}


def near_copies(seed):
    """Chains of edited copies, short texts, and one passage that unrelated texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage, texts = [word() for _ in range(60)], [None, "", " ", "One two", "one TWO", "one two three four five"]
    for _ in range(12):
        texts.append(" ".join([word() for _ in range(rng.randrange(20, 90))] + passage))
    for _ in range(8):
        words = [word() for _ in range(rng.randrange(8, 120))]
        for _ in range(rng.randrange(1, 14)):
            texts.append(" ".join(words).title() if rng.random() < 0.2 else " ".join(words))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = word()
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


def related_texts(seed):
    """One group of near copies, some at the edge of a link, among texts that share a passage but don't link."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage, texts = [word() for _ in range(90)], []
    for _ in range(60):
        texts.append([*passage, *(word() for _ in range(rng.choice([14, 20, 30])))])
    for _ in range(60):
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    return [(i, " ".join(t)) for i, t in enumerate(texts, start=7)]


def bridged_texts(seed):
    """Two tight groups of copies far from each other, with a chain of edits between them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    start, end = [word() for _ in range(100)], [word() for _ in range(100)]
    texts = [[*base[:at], word(), *base[at + 1 :]] for at in range(100) for base in (start, end)]
    texts += [end[:cut] + start[cut:] for cut in range(7, 100, 7)]
    return [(i, " ".join(t)) for i, t in enumerate(texts, start=7)]


def test_one_row_of_each_text_stays(spark):
    rows = [(3, "a b", "x"), (3, "a b", "x"), (5, "a  b", "y"), (None, "a b", "z"), (None, "c", "z"), (None, "c", "z"), (7, "d", None), (7, "e", None), (8, None, ""), (9, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "c"), (3, "a b"), (7, "d"), (7, "e"), (8, "")]

"""Importance resampling and whitening against plain versions of their definitions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from berkas.llm import importance, whitening


def features(text, longest_run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


def drawn(rows, target, buckets, longest_run, percent, least_words):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    found = [features(t, longest_run) for _, t in rows]
    s, t = Counter(bucket(f) for _, fs in found for f in fs), Counter(bucket(f) for x in target for f in features(x, longest_run)[1])
    out = []
    for (doc_id, _), (words, fs) in zip(rows, found):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in map(bucket, fs))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, words, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    for i, r in enumerate(able[: len(able) * percent // 100]):
        r[5] = i + 1
    return out


@pytest.mark.parametrize("longest_run", [1, 3])
def test_drawn_documents(spark, longest_run):
    rng = random.Random(5)
    words = ["Alpha", "beta", "gÄmma", "x9", "ÉTÉ", "don't", "e-mail", "日本"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    rows += [(None, "beta " * 40), (None, None), (7, rows[7][1]), (7, rows[7][1]), (900, ""), (901, "x9 " * 30_000), (902, "\x00a\x7fb")]
    target = ["alpha beta beta", None, "x9, x9"]
    docs = spark.createDataFrame([(*r, "?") for r in rows], "doc_id long, text string, score string")
    got = importance.draw_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest_run=longest_run, buckets=50)
    def key(r):
        return tuple(-1 if v is None else v for v in r)

    assert sorted(map(key, got.collect())) == sorted(map(key, drawn(rows, target, 50, longest_run, 30, 20)))


def test_nothing_to_draw(spark):
    docs, none = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert [r["rank"] for r in importance.draw_documents(docs, none).collect()] == [None, None]
    assert importance.draw_documents(none, docs).count() == 0


@pytest.mark.parametrize("bracket", [0.0, 1e-6, 0.01, 2.0])
def test_bracket_is_widened_until_it_holds_the_cutoff(spark, bracket):
    values = [i * i % 997 for i in range(3000)] + [500] * 1000
    scores = spark.createDataFrame([(v,) for v in values], "score long")
    for k in (1, 400, 2000, 4000):
        assert importance.kth_highest(scores, k, 4000, bracket or 1e-9) == sorted(values, reverse=True)[k - 1]


def made_up_vectors():
    rng = np.random.default_rng(6)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    return [*rows, *[rows[0]] * 200, rows[1]]


@pytest.mark.parametrize("once", [False, True])
def test_whitened_embeddings(spark, once):
    vectors = made_up_vectors()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("-inf")] * 6]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, x int")
    got = whitening.whiten_embeddings(frame, components=4, each_vector_once=once).collect()
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0) if once else x
    n, sums = len(fit), fit.sum(0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = np.zeros((len(x), 4))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(variances[::-1][r.component - 1] / variances.sum()) and r.identity_error < 1e-9
    assert len(got) == found.size and np.abs(found * np.sign(found[0] * want[0]) - want).max() < 1e-6


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    flat = whitening.whiten_embeddings(spark.createDataFrame([(i, [float(i), 5.0]) for i in range(4)], schema))
    assert {r.component for r in flat.collect()} == {1}
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))


@given(st.lists(st.lists(st.integers(-(2**57), 2**57), min_size=3, max_size=3), min_size=1, max_size=4))
def test_exact_squares(rows):
    assert whitening.exact_squares(np.array(rows)) == [sum(v * v for v in row) for row in rows]

"""The hidden Markov model against sums over all paths, and scores against plain counts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from berkas.llm import hidden_markov as hmm


def small_model(states=3, symbols=5):
    rng = np.random.default_rng(1)
    starts, moves, emissions = rng.random((2, states)), rng.random((states, states)), rng.random((symbols, states))
    return hmm.Model(starts / starts.sum(1, keepdims=True), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0))


def paths(model, text, start):
    for path in itertools.product(range(len(model.moves)), repeat=len(text)):
        p = model.starts[start, path[0]] * math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))
        yield path, p * math.prod(model.emissions[w, s] for w, s in zip(text, path))


TEXTS = [np.array(t) for t in ([0, 1, 2, 4], [4], [3, 3, 3, 0, 1, 4], [1, 4], [2, 4])]


def test_likelihood_is_the_sum_over_all_paths():
    model = small_model()
    want = [math.log10(sum(p for _, p in paths(model, t, 0))) for t in TEXTS]
    assert hmm.log10_likelihoods(model, TEXTS) == pytest.approx(want)


def test_expected_counts_are_those_of_all_paths():
    model, first = small_model(), np.array([True, False, True, False, True])
    want, got = (hmm.Model(np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((5, 3))) for _ in range(2))
    for text, start in zip(TEXTS, np.where(first, 0, 1)):
        total = sum(p for _, p in paths(model, text, start))
        for path, p in paths(model, text, start):
            want.starts[start, path[0]] += p / total
            for w, s in zip(text, path):
                want.emissions[w, s] += p / total
            for a, b in itertools.pairwise(path):
                want.moves[a, b] += p / total
    hmm.add_expected_counts(model, TEXTS, first, got)
    for name in ("starts", "moves", "emissions"):
        assert getattr(got, name) == pytest.approx(getattr(want, name))


def test_every_pass_raises_the_likelihood(monkeypatch):
    monkeypatch.setattr(hmm, "SMOOTH_WORDS", 1e-9)
    monkeypatch.setattr(hmm, "SMOOTH_MOVES", 1e-9)
    rng, model, seen = np.random.default_rng(2), small_model(), []
    texts = [np.append(rng.integers(0, 2, 9) + 2 * (i % 2), 4) for i in range(40)]
    for _ in range(8):
        sums = hmm.Model(np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((5, 3)))
        seen.append(hmm.add_expected_counts(model, texts, np.ones(40, bool), sums))
        model = hmm.next_model(sums, np.full(5, 0.2))
    assert all(a <= b + 1e-9 for a, b in itertools.pairwise(seen)) and seen[-1] > seen[0] + 10


def made_up_texts():
    """Two invented languages, one-off words, and odd texts."""
    rng = random.Random(4)
    words = [f"a{i}" for i in range(12)], [f"b{i}" for i in range(12)]
    texts = [" ".join([*rng.choices(words[i % 2], k=rng.randrange(5, 40)), f"Once{i % 150}"]) for i in range(300)]
    return [*texts, None, "", " \t\n", "É é ÀB\x0bb\x1cc", texts[0], "a1 " * 3000]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, t, i % 7 == 2, "x") for i, t in enumerate(made_up_texts())] + [(None, "a1 a2", None, "x"), (3, "a1 a2", False, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, test boolean, symbols string")
    return rows, hmm.score_texts(docs, F.col("test"), states=4).collect()


def test_base_score_follows_from_plain_counts(scored):
    rows, got = scored
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, (_, t, *_) in enumerate(rows)}
    counts = Counter(w for i, (_, _, test, _) in enumerate(rows) if not test for w in tokens[i])
    n, v = counts.total(), len(counts)
    want = sorted((-1 if r[0] is None else r[0], bool(r[2]), len(tokens[i]), sum(w in counts for w in tokens[i]), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens[i]), 6)) for i, r in enumerate(rows))
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5], round(r.base_score, 6)) for r in got) == want


def test_hidden_states_predict_held_out_texts_better(scored):
    held_out = [r for r in scored[1] if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.1 * sum(r.n_tokens for r in held_out)


def test_vocabulary_keeps_no_more_frequent_words_than_allowed(spark):
    counts = spark.createDataFrame([(f"w{i}".encode(), 1000 // (i + 1)) for i in range(600)], "word binary, n long")
    some = hmm.read_vocabulary(counts, 5, most=50)
    assert 30 < len(some.words) <= 50 and some.words[0] == b"w0" and some.distinct == 601
    assert some.tokens == 5 + sum(1000 // (i + 1) for i in range(600)) and some.shares().sum() == pytest.approx(1)


@pytest.mark.parametrize("rows, test", [([], False), ([(1, "a b")], True)])
def test_without_training_texts(spark, rows, test):
    got = hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(test), passes=1).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0)] * len(rows)

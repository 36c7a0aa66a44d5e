"""Quality grades of texts by ordinal regression with hashed text features.

A cumulative-link model: P(grade <= k) = sigmoid(threshold_k - w.x), with one weight
vector for all grades and ascending thresholds. It gives each document its expected grade
and the probability of the top grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1 << 18
# The model is fitted on at most so many rated documents, taken by a hash of their id.
SAMPLE_DOCS = 16_000
EPOCHS, BATCH, RATE, DECAY = 10, 64, 0.1, 1e-4
# Features of fewer rated documents are left out.
MIN_DOCS = 15
# A document is kept when it gets the top grade with at least this probability.
KEEP_PROBABILITY = 0.6
MEMORY_WORDS = 1_000_000
STEM_BYTES = 5
STRIPPED = b".,;:!?\"'()"


def featurizer():
    """A function from a text to the sorted hashed features it has.

    Features are its distinct words in lower case, their stems, and the shape of the text: steps of its
    length, of its shares of symbols and capitals, and of repeated words and lines.
    """
    import xxhash

    known: dict[bytes, list[int]] = {}

    def shape(name: str, share: float, steps: int = 20) -> int:
        return xxhash.xxh3_64_intdigest(f"{name} {int(share * steps)}", seed=1) % (DIMENSIONS - 1) + 1

    def features(text: str | None) -> np.ndarray:
        raw = (text or "").encode()
        words, lines = raw.split(), raw.split(b"\n")
        distinct = set(words)
        if len(known) > MEMORY_WORDS:
            known.clear()
        for word in distinct.difference(known):
            plain = word.lower().strip(STRIPPED)
            known[word] = [xxhash.xxh3_64_intdigest(x) % (DIMENSIONS - 1) + 1 for x in (plain, plain[:STEM_BYTES] + b"~")]
        letters = max(len(raw), 1)
        symbols = sum(map(raw.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">", b"!")))
        capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        shapes = [
            shape("length", np.log2(len(words) + 1), 2), shape("symbols", symbols / letters, 40), shape("capitals", capitals / letters),
            shape("repeated words", 1 - len(distinct) / max(len(words), 1)), shape("repeated lines", 1 - len(set(lines)) / len(lines)),
        ]
        return np.unique(np.array([*chain.from_iterable(map(known.__getitem__, distinct)), *shapes], np.int64))

    return features


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades
    grades: list[int]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold, by row."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, seed: int = 0) -> GradeModel:
    """The model for texts with feature indices ``rows`` and integer ``grades``."""
    names = sorted(set(grades.tolist()))
    y, rng = np.searchsorted(names, grades), np.random.default_rng(seed)
    # rare words tell nothing and keep the weight 0; feature 0 is in every text
    common = np.bincount(np.concatenate(rows), minlength=DIMENSIONS) >= MIN_DOCS
    rows = [np.concatenate([[0], x[common[x]]]) for x in rows]
    shares = np.cumsum(np.bincount(y, minlength=len(names)))[:-1] / len(y)
    thresholds, weights = np.log(shares / (1 - shares)), np.zeros(DIMENSIONS)
    squares, threshold_squares = np.full(DIMENSIONS, 1e-2), np.full(len(thresholds), 1e-2)
    for _ in range(EPOCHS if len(names) > 1 else 0):
        for some in np.array_split(rng.permutation(len(rows)), -(-len(rows) // BATCH)):
            sizes, flat = np.array([len(rows[i]) for i in some]), np.concatenate([rows[i] for i in some])
            scores = np.add.reduceat(weights[flat], np.concatenate([[0], np.cumsum(sizes)[:-1]]))
            # likelihood of a grade: the difference of two neighbouring cumulative links
            edges = np.concatenate([np.full((1, 1), -np.inf), thresholds[None], np.full((1, 1), np.inf)], axis=1)[0]
            high, low = (1 / (1 + np.exp(-np.clip(edges[y[some] + k] - scores, -30, 30))) for k in (1, 0))
            slope_high, slope_low, p = high * (1 - high), low * (1 - low), np.maximum(high - low, 1e-9)
            gradient = (slope_high - slope_low) / p  # of the loss, by score
            at, places = np.unique(flat, return_inverse=True)
            step = np.bincount(places, np.repeat(gradient, sizes)) / len(some) + DECAY * weights[at]
            squares[at] += step * step
            weights[at] -= RATE * step / np.sqrt(squares[at])
            by_threshold = np.bincount(y[some], slope_low / p, minlength=len(names))[1:] - np.bincount(y[some], slope_high / p, minlength=len(names))[:-1]
            threshold_squares += (by_threshold / len(some)) ** 2
            thresholds = np.maximum.accumulate(thresholds - RATE * by_threshold / len(some) / np.sqrt(threshold_squares))
    return GradeModel(weights.astype(np.float32), thresholds, names)


def fit_grades(docs: DataFrame, ratings: DataFrame, sample_docs: int = SAMPLE_DOCS) -> GradeModel | None:
    """A model from the texts of ``docs`` and their ``ratings`` (doc_id, grade).

    None when no rated document has a grade. At most ``sample_docs`` are used.
    """
    rated = ratings.filter("doc_id IS NOT NULL AND grade IS NOT NULL").dropDuplicates(["doc_id"])
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = featurizer()
        for texts in batches:
            yield texts.map(lambda t: features(t).astype("<u4").tobytes())

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", packed("text").alias("x")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    return fit_ordinal([np.frombuffer(r["x"], "<u4").astype(np.int64) for r in rows], np.array([r["grade"] for r in rows])) if rows else None


def grade_documents(docs: DataFrame, model: GradeModel | None, keep: float = KEEP_PROBABILITY) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): expected_grade, p_top and kept.

    NULL texts are graded as empty ones. Without a model the grades are NULL and all
    documents are kept.
    """
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("p_top"), F.lit(True).alias("kept"))

    @F.pandas_udf("struct<expected_grade: double, p_top: double>")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = featurizer()
        for texts in batches:
            found = map(features, texts)
            tails = model.tails(np.array([model.weights[0] + model.weights[x].sum() for x in found], dtype=float))
            top = tails[:, -1] if len(model.thresholds) else np.ones(len(texts))
            yield pd.DataFrame({"expected_grade": model.grades[0] + tails @ np.diff(model.grades), "p_top": top})

    graded = docs.select("doc_id", grade(F.coalesce("text", F.lit(""))).alias("g")).select("doc_id", "g.*")
    return graded.withColumn("kept", F.col("p_top") >= keep)


def label_grade() -> Column:
    """A grade from 0 to 2: one point for good quality, one for not being toxic."""
    return F.col("quality") + 1 - F.col("toxic")


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected grade of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ratings = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", label_grade().alias("grade"))
    return grade_documents(docs, fit_grades(docs, ratings))

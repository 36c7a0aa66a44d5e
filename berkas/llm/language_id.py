"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter n-grams (one to three characters, hashed), weighted by
TF-IDF and normalised. Each language has several centroids, found by clustering its
training texts, so that different kinds of text in one language keep their own centre.
A text takes the language of the centroid with the highest cosine, and is marked as
rejected when it lies further out than nearly all training texts of that centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 8_192
CENTROIDS = 4
# The model is fitted on at most so many texts of each language, taken by a hash of their id.
SAMPLE_PER_LANGUAGE = 500
# Share of a centroid's training texts that its radius leaves out.
OUTSIDE = 0.005
UNKNOWN = "und"
PART_CHARS = 1_000_000
BATCH_TEXTS = 256


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed letter n-grams of a whole text; other characters part words."""
    counts = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(text), PART_CHARS):
        part = f" {text[i : i + PART_CHARS].lower()} "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").copy()
        codes[(codes < 97) | (codes > 122) & (codes < 192)] = 32
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        single = b * np.uint32(0x9E3779B1)
        double = single ^ (c * np.uint32(0x85EBCA6B) + np.uint32(1))
        triple = double ^ (a * np.uint32(0xC2B2AE35) + np.uint32(2))
        grams = np.concatenate([single[b != 32], double, triple]) * np.uint32(0x27D4EB2F)
        counts += np.bincount(grams >> np.uint32(19), minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    weights: np.ndarray  # inverse document frequency by dimension
    centroids: np.ndarray  # one row per centroid
    languages: list[str]
    radii: np.ndarray  # the lowest cosine of a text that a centroid accepts

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        out = np.log1p(counts) * self.weights
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = self.vectors(counts) @ self.centroids.T
        return cosines.argmax(1), np.clip(cosines.max(1), 0, 1)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``k`` clusters by cosine, started from texts far apart."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(1)
        sums = np.array([vectors[own == i].sum(0) if (own == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """A model from ``labelled`` (doc_id, text, lang); None when it has no usable row.

    The n-grams are counted by the executors; the driver gets the counts of at most
    ``per_language`` texts of each language.
    """
    usable = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").filter(F.col("text").rlike(r"\p{L}"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("place", place).filter(F.col("place") <= per_language)

    @F.pandas_udf("struct<grams: binary, counts: binary>")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        rows = [ngram_counts(t) for t in texts]
        return pd.DataFrame({"grams": [np.flatnonzero(r).astype("<u2").tobytes() for r in rows], "counts": [r[r > 0].astype("<f4").tobytes() for r in rows]})

    texts = usable.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    rows = texts.select("doc_id", "lang", sparse("text").alias("v")).select("doc_id", "lang", "v.*").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["doc_id"]))
    counts, langs = np.zeros((len(rows), DIMENSIONS), np.float32), np.array([r["lang"] for r in rows])
    for row, r in zip(counts, rows):
        row[np.frombuffer(r["grams"], "<u2")] = np.frombuffer(r["counts"], "<f4")
    model = LanguageModel(np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1, np.empty(0), [], np.empty(0))
    vectors, centres = model.vectors(counts), {}
    for lang in sorted(set(langs.tolist())):
        centres[lang] = cluster(vectors[langs == lang], CENTROIDS)
    model.centroids = np.vstack(list(centres.values())).astype(np.float32)
    model.languages = [lang for lang, c in centres.items() for _ in c]
    own, cosines = model.nearest(counts)
    model.radii = np.array([np.quantile(cosines[own == i], OUTSIDE) if (own == i).any() else 1.0 for i in range(len(model.languages))])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): lang_pred, score (cosine) and rejected.

    A NULL text or one without a letter is 'und' with score 0, as is every text when there
    is no model. A rejected text lies outside the radius of its nearest centroid; its
    ``lang_pred`` still names the nearest language.
    """

    @F.pandas_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = []
            for i in range(0, len(texts), BATCH_TEXTS):
                own, cosines = model.nearest(np.array([ngram_counts(t or "") for t in texts.iloc[i : i + BATCH_TEXTS]]))
                parts.append(pd.DataFrame({"lang_pred": [model.languages[j] for j in own], "score": cosines.astype(float), "rejected": cosines < model.radii[own]}))
            yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = F.when(has_letter, predict("text")).otherwise(unknown) if model else unknown
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")

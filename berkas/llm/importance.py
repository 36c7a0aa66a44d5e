"""Drawing of documents whose words resemble those of a target collection.

A document's weight is the log-likelihood ratio of its hashed words or word runs between the
target texts and the corpus. Gumbel noise on the weights makes the highest scores a draw
without replacement. The score from which documents are drawn is found without sorting them
all: a quantile sketch brackets it, exact counts outside the bracket prove that it lies
inside, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.functions.ranking import global_rank
from berkas.llm.scratch import Scratch

BUCKETS = 10_000
# Weights and scores are whole thousandths.
UNIT = 1_000
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
# Half the width of the first bracket, as a share of the documents, and its growth.
BRACKET = 0.002
WIDER = 8
MEMORY_FEATURES = 500_000

# ASCII capitals become small letters; ASCII other than letters and digits parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class FeatureBuckets(dict):
    """The bucket of each feature, by a checksum of its bytes."""

    def __init__(self, buckets: int, longest_run: int):
        self.buckets, self.longest_run = buckets, longest_run

    def __missing__(self, feature: bytes) -> int:
        if len(self) > MEMORY_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """The number of words of a text and the buckets of all its features."""
        words = features = (text or b"").translate(WORD_BYTES).split()
        for n in range(2, self.longest_run + 1):
            features = features + [b" ".join(run) for run in zip(*(words[i:] for i in range(n)))]
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = FeatureBuckets(buckets, longest_run), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(known.of(text.as_py())[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight; each bucket counts once more than it holds."""
    whole, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(UNIT * math.log((t + 1) * whole / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """The summed gains of each document's features: doc_id, n_words, n_features, weight."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(len(gains), longest_run)
        for batch in batches:
            found = [known.of(text.as_py()) for text in batch.column(1)]
            columns = [n for n, _ in found], [len(b) for _, b in found], [int(gains[b].sum()) for _, b in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "n_words", "n_features", "weight"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(add, f"doc_id {doc_id}, n_words long, n_features long, weight long")


def kth_highest(scores: DataFrame, k: int, n: int, bracket: float = BRACKET) -> int:
    """The ``k``-th highest of the ``n`` values of ``scores`` (score), for k from 1 to n."""
    while True:
        ends = [max(0.0, 1 - k / n - bracket), min(1.0, 1 - k / n + bracket)]
        low, high = scores.agg(F.percentile_approx("score", ends, 10_000)).first()[0]
        if bracket >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < k <= above + inside:
            ranked = global_rank(scores.filter(F.col("score").between(low, high)), [F.desc("score")])
            return ranked.filter(F.col("rank") == k - above).first()["score"]
        bracket *= WIDER


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
                   longest_run: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words``, by their likeness to ``target`` (text).

    Features are all runs of one to ``longest_run`` words. One row per row of ``docs``
    (doc_id, text): doc_id, n_words, n_features, weight, score and rank, from 1 for the
    highest score; rows that aren't drawn have no rank. Ties go to the smaller doc_id, NULL
    last. A NULL text has no words. Repeated rows each have a place of their own, with equal
    scores. Without target texts all features count as equally rare there.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest_run), bucket_counts(target, buckets, longest_run))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-UNIT * F.log(-F.log(chance)))
    with Scratch(docs.sparkSession) as scratch:
        scored = scratch.save(weigh(docs, gains, longest_run).withColumn("score", F.col("weight") + noise), "scored")
        able = scored.filter(F.col("n_words") >= least_words)
        n = able.count()
        k = n * percent // 100
        if not k:
            return scratch.keep(scored.withColumn("rank", F.lit(None).cast("long")))
        least = kth_highest(able.select("score"), k, n)
        drawn = (F.col("n_words") >= least_words) & (F.col("score") >= least)
        # documents that tie with the last one are ranked too, and lose their rank beyond k
        ranked = global_rank(scored.filter(drawn), [F.desc("score"), F.asc_nulls_last("doc_id")])
        ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
        return scratch.keep(ranked.unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_documents(docs, target).select("doc_id", "n_features", "weight", "score", "rank")

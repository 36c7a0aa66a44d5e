"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are first rounded to a grid, where many rows share one vector. Each distinct vector
is then handled once, with its number of rows as its weight: in the covariance, which sums
weighted products of centred vectors over all partitions, and in the whitening itself, whose
result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.llm.scratch import Scratch

# Steps of the grid in a unit, and what keeps its numbers positive.
GRID = 64
SHIFT = 1_000_000
COMPONENTS = 32
BATCH_VECTORS = 2_000


def vectors_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def weighted_products(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of weight * y * y' over ``vectors`` (x, weight), where ``prepare`` turns x into y."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_VECTORS):
                some = batch.slice(at, BATCH_VECTORS)
                y = prepare(vectors_of(some.column(0)))
                total += (y * some.column(1).to_numpy()[:, None]).T @ y
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "v"])

    out = np.zeros((size, size))
    for i, j, v in vectors.select("x", "weight").mapInArrow(add, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = out[j, i] = v
    return out


def exact_squares(values: np.ndarray) -> list[int]:
    """The exact sum of squares of each row of whole numbers of up to 57 bits.

    Their products are summed in parts that stay below 64 bits, and put together without a limit.
    """
    high, low = np.divmod(np.abs(values), 1 << 31)
    low_high, low_low = np.divmod(low, 1 << 16)
    parts = (high * high, 62), (high * low_high, 48), (high * low_low, 32), (low_high * low_high, 32), (low_high * low_low, 17), (low_low * low_low, 0)
    sums = [(p.sum(1).tolist(), shift) for p, shift in parts]
    return [sum(s[i] << shift for s, shift in sums) for i in range(len(values))]


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS, each_vector_once: bool = False) -> DataFrame:
    """Whitened ``embeddings`` (vec_id, embedding): one row per row and component.

    The covariance weighs each distinct vector by its rows, or by one with
    ``each_vector_once``. Columns: vec_id, component (from 1, by falling variance), n (the
    weights' sum), deviation (n squared times the squared distance from the mean, exact;
    NULL beyond 64 bits), whitened, explained (the component's share of the variance) and
    identity_error (how far the whitened covariance is from the identity, at most).

    Rows with a NULL or empty vector, or with a NULL or non-finite entry, are left out.
    Components without variance are too, so equal vectors alone give no rows. Repeated rows
    stay. Vectors of different lengths are an error.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID) + SHIFT)
    with Scratch(embeddings.sparkSession) as scratch:
        rows = embeddings.filter((F.size("embedding") > 0) & finite).select("vec_id", grid.alias("x"))
        weight = F.lit(1).cast("long") if each_vector_once else F.count("*")
        distinct = scratch.save(rows.groupBy("x").agg(weight.alias("weight")), "distinct")
        n, size, longest = distinct.agg(F.sum("weight"), F.min(F.size("x")), F.max(F.size("x"))).first()
        if size != longest:
            raise ValueError(f"vectors have {size} to {longest} entries")
        size = size or 0
        each = distinct.select("weight", F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col") * F.col("weight")))
        sums = np.array([s for _, s in sorted(each.collect())], np.int64)

        def apart(x: np.ndarray) -> np.ndarray:
            return n * x - sums

        covariance = weighted_products(distinct, lambda x: apart(x) / n, size) / (n or 1)
        variances, axes = np.linalg.eigh(covariance)
        used = [i for i in range(size - 1, -1, -1) if variances[i] > variances[-1] * size * np.finfo(float).eps][:components]
        scaled = axes[:, used] / np.sqrt(variances[used])
        explained = (variances[used] / np.trace(covariance)).tolist() if used else []
        spread = weighted_products(distinct, lambda x: apart(x) / n @ scaled, len(used)) / (n or 1)
        error = float(np.abs(spread - np.eye(len(used))).max(initial=0))

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH_VECTORS):
                    some = batch.slice(at, BATCH_VECTORS)
                    distance = apart(vectors_of(some.column(0)))
                    squares = [s if s < 1 << 63 else None for s in exact_squares(distance)]
                    yield pa.RecordBatch.from_arrays([some.column(0), pa.array(squares, pa.int64()), pa.array(list(distance / n @ scaled), pa.list_(pa.float64()))], names=["x", "deviation", "whitened"])

        done = scratch.save(distinct.select("x").mapInArrow(whiten, "x array<long>, deviation long, whitened array<double>"), "whitened")
        share = F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("pos"))
        return scratch.keep(rows.join(done, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened")).select(
            "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            share.alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings, whitened, up to 32 components each."""
    return whiten_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

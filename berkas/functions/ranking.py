"""Dense global row numbers without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berkas.session import checkpoint_dir

# Spark's increasing ids hold the partition above these bits and the row's place below.
PLACE_BITS = 33


def global_rank(df: DataFrame, order: list, name: str = "rank", start: int = 1) -> DataFrame:
    """Dense row numbers from ``start`` in a total ``order``.

    A window with an ordering but no partition would move every row into one task.
    Instead the frame is range-partitioned by the sort and written once with each row's
    partition and place. The offsets, one per partition, come from that same copy: a
    second sort could draw other partition borders.
    """
    checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", PLACE_BITS).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    ranked = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.lit(start) + F.col("_offset") + place).cast("bigint")).drop("_part", "_at", "_offset")

"""Intermediate tables of one operator call, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from berkas.session import checkpoint_dir


class Scratch:
    """Writes intermediate tables once and removes them when the operator is done.

    The tables lie in a new folder below the checkpoint folder, so a lost executor costs
    no more than the step that was running. ``keep`` writes the (narrow) result as a
    checkpoint, which outlives the folder and which Spark itself cleans up.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint()

    def __exit__(self, *error) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

"""Storage jobs: appending result rows to a target table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.plans.context import Job
from berkas.sources import store


def write_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the ledger's rows to a ledger table at ``target`` (created when missing)
    with generated ``id``, defaults and audit times, then append the same rows again:
    the second append adds nothing. Returns the target table as stored."""
    target = target or os.path.join(store.scratch_folder(spark, "ledger-table"), "processed_files")
    rows = Job(spark, root).t.processed_files.drop("id")
    defaults = {"is_processed": False, "error_message": ""}
    store.write_table(spark, rows, target, ["s3_path"], defaults=defaults)
    store.write_table(spark, rows, target, ["s3_path"], defaults=defaults)
    return spark.read.parquet(target).select(
        "id", "s3_path", "filename", "year_directory", "processing_date", "is_processed", "total_pages",
        "processed_pages", "last_processed_page", "sijil_type", "error_message", "created_at", "updated_at",
    ).withColumn("id", F.col("id").cast("bigint"))

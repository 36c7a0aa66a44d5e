"""Writers: idempotent appends, exact text round trips, block archives, snapshots."""

import os
import uuid

from conftest import data_dir
from pyspark.sql import functions as F

from berkas.plans import ocr_blocks


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def test_block_archive_reads_back_as_blocks(spark, scratch):
    root = data_dir("sf0.001")
    path = _fresh(scratch, "archive")
    summary = ocr_blocks.archive_blocks(spark, root, path)
    blocks = ocr_blocks.read_blocks(spark, root)
    counts = {r.doc_key: r.n for r in blocks.groupBy("doc_key").agg(F.count("*").alias("n")).collect()}
    assert {r.doc_key: r.n_blocks for r in summary.collect()} == counts
    back = spark.read.schema(ocr_blocks.ARCHIVE_SCHEMA).json(path)
    one = back.select("doc_key", F.posexplode("blocks").alias("seq", "b")).select(
        "doc_key", F.col("seq").cast("bigint"), F.col("b.Id").alias("block_id"), F.col("b.Text").alias("text"))
    original = blocks.select("doc_key", "seq", "block_id", "text")
    assert one.exceptAll(original).count() == 0 and original.exceptAll(one).count() == 0

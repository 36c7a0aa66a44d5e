"""The distributed ranking, and plan properties: no Cartesian products, Python only in
header matching."""

import datetime as dt
import random
import re

import pytest
from conftest import data_dir

from berkas.functions.ranking import global_rank
from berkas.plans import branch_lists, review
from berkas.schemas import table_schema
from berkas.sources import ocr
from berkas.sources.tables import Tables


def test_global_rank_matches_a_sort(spark):
    rnd = random.Random(7)
    # made-up rows with repeated times so ties are broken by id
    rows = [(i, rnd.randint(0, 50) if i % 9 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, t int").repartition(13)
    from pyspark.sql import functions as F

    ranked = global_rank(df, [F.col("t").desc_nulls_last(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 5001))
    assert [r["id"] for r in got] == [w[0] for w in want]


def test_no_shuffle_carries_whole_result_pages(spark):
    plan = ocr.read_blocks(Tables(spark, data_dir("sf0.001")).ocr_responses)
    text = plan._jdf.queryExecution().explainString(plan._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\(\d+\) (?:Exchange|Sort)\nInput \[\d+\]: \[(.*)\]", text)
    assert moved and not any("blocks#" in columns for columns in moved)


def test_pages_delivered_twice_count_once(spark):
    schema = table_schema("ocr_responses")
    def page(job, no, at, n):
        blocks = [{"Id": f"{job}{no}{i}", "BlockType": "LINE"} for i in range(n)]
        return {"doc_key": "d", "job_id": job, "response_no": no, "job_status": "SUCCEEDED", "received_at": dt.datetime(2024, 1, at), "blocks": blocks}

    pages = [page("a", 1, 1, 4), page("b", 1, 2, 3), page("b", 2, 3, 2), page("b", 1, 2, 3), page("b", 3, 2, 0)]
    got = ocr.read_blocks(spark.createDataFrame(pages, schema).repartition(4)).select("seq", "block_id").collect()
    assert sorted(map(tuple, got)) == [(0, "b10"), (1, "b11"), (2, "b12"), (3, "b20"), (4, "b21")]

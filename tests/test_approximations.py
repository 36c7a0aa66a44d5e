"""Approximate reports stay within their stated error against exact brute-force counts."""

import math
import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from berkas.operators.rosters import approx_distinct
from berkas.plans import reports, rosters
from berkas.plans.context import Job


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_members_within_error(spark, folder):
    root = data_dir(folder)
    members = rosters.RosterJob.pending(spark, root).members().collect()
    exact = {}
    for m in members:
        if m.no_kp and re.search(r"[0-9]", m.no_kp):
            exact.setdefault(m.party_name, set()).add(re.sub(r"[^0-9]", "", m.no_kp))
    got = {r.party_name: r.approx_members for r in rosters.approx_distinct_members(spark, root).collect()}
    assert set(got) == set(exact)
    for party, ids in exact.items():
        if len(ids) <= 100:
            assert got[party] == len(ids)
        else:
            assert abs(got[party] - len(ids)) <= 0.05 * len(ids)


def test_distinct_sketch_for_a_large_group(spark):
    # made-up identity numbers: one large group (sketch) and one small group (exact)
    rows = [("big", str(i % 40000)) for i in range(120000)] + [("small", str(i % 37)) for i in range(500)]
    df = spark.createDataFrame(rows, "party_name string, identity string")
    got = {r.party_name: r.approx_members for r in approx_distinct(df, "party_name", "identity").collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 40000) <= 0.05 * 40000


def test_confidence_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    job = Job(spark, root)
    groups = {}
    rows = job.blocks.filter(F.col("confidence").isNotNull()).join(
        job.routes.select("doc_key", "family"), "doc_key").select("family", "block_type", "confidence").collect()
    for r in rows:
        groups.setdefault((r.family, r.block_type), []).append(r.confidence)
    got = reports.confidence_quantiles(spark, root).collect()
    assert {(r.family, r.block_type) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.family, r.block_type)])
        n = len(values)
        assert r.n_blocks == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)

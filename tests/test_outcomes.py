"""The document gate of branch lists, from the parts that it decides on."""

import os

import pytest
from compare import duck
from conftest import data_dir

from berkas import presets
from berkas.plans import branch_lists
from berkas.plans.corpus import FILTER_YEARS_SQL

FOLDERS = os.environ.get("BERKAS_TEST_FOLDERS", "sf0.01,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
def test_document_outcomes(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    job = branch_lists.BranchJob(spark, root)
    skip = {r[0] for r in con.execute(
        "SELECT s3_path FROM stored_branches UNION SELECT s3_path FROM flagged_branches "
        "UNION SELECT s3_path FROM reprocessing_queue").fetchall()}
    docs = {r[0] for r in con.execute(
        f"SELECT doc_key FROM ({FILTER_YEARS_SQL}) WHERE doc_key IN (SELECT doc_key FROM ocr_responses)").fetchall()}
    status = {r.doc_key: r.job_status for r in job.jobs.collect()}
    conf = {r.doc_key: r.confidence for r in job.confidence.collect()}
    n_acc, n_rev = {}, {}
    for r in job.accepted.collect():
        n_acc[r.doc_key] = n_acc.get(r.doc_key, 0) + 1
    for r in job.review.collect():
        n_rev[r.doc_key] = n_rev.get(r.doc_key, 0) + 1
    want = {}
    for d in docs:
        a, v, c = n_acc.get(d, 0), n_rev.get(d, 0), conf.get(d, 0.0)
        if d in skip:
            want[d] = "skipped"
        elif status.get(d) not in presets.GOOD_JOB_STATES:
            want[d] = "failed"
        elif c < 80:
            want[d] = "failed"
        elif a and not v:
            want[d] = "full"
        elif a and v:
            want[d] = "partial"
        else:
            want[d] = "failed"
    got = {r.doc_key: r.outcome for r in job.outcomes.collect()}
    assert got == want

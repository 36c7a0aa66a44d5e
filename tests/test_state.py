"""Saved state: tables appear together, dead runs change nothing, and only touched parts are written."""

import os
import uuid

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from berkas.plans import runs

SCHEMA = "s3_path string, n int"


@pytest.fixture
def folder(scratch):
    return os.path.join(scratch, f"state-{uuid.uuid4().hex}")


def rows(state, name="t"):
    return sorted(tuple(r) for r in state.read(name).collect())


def test_second_branch_list_run_reads_no_stored_document(spark, folder):
    root = data_dir("sf0.01")
    runs.run_branch_lists(spark, root, folder)
    saved = runs.open_state(spark, root, folder)
    job = runs.BranchJob.pending(spark, root, overrides={n: saved.read(n) for n in runs.BRANCH_TABLES})
    assert job.doc_blocks.isEmpty() and job.outcomes.filter(F.col("outcome") != "skipped").isEmpty()

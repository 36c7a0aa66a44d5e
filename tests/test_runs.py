"""Full runs write results, dead letters and the ledger; a rerun adds no rows."""

import os
import uuid

from conftest import data_dir

from berkas.plans import runs


def _counts(report):
    return {r.output: r.rows for r in report.collect()}


def test_roster_and_constitution_runs_are_idempotent(spark, scratch):
    root = data_dir("sf0.01")
    state = os.path.join(scratch, f"state-{uuid.uuid4().hex}")
    a = _counts(runs.run_rosters(spark, root, state))
    b = _counts(runs.run_rosters(spark, root, state))
    assert a == b and a["results/ajk"] > 0
    c = _counts(runs.run_constitutions(spark, root, state))
    d = _counts(runs.run_constitutions(spark, root, state))
    assert c["results/perlembagaan"] == d["results/perlembagaan"] > 0


def test_store_blocks_round_trip(spark, scratch):
    from berkas.plans import ocr_blocks

    root = data_dir("sf0.001")
    path = os.path.join(scratch, f"blocks-{uuid.uuid4().hex}")
    stored = ocr_blocks.store_blocks(spark, root, path).drop("relationships")
    original = ocr_blocks.read_blocks(spark, root).drop("relationships")
    assert stored.exceptAll(original).count() == 0 and original.exceptAll(stored).count() == 0


def test_branch_list_second_run_adds_nothing(spark, scratch):
    root = data_dir("sf0.01")
    state = os.path.join(scratch, f"state-{uuid.uuid4().hex}")
    first = _counts(runs.run_branch_lists(spark, root, state))
    second = _counts(runs.run_branch_lists(spark, root, state))
    for table in ("stored_branches", "flagged_branches", "reprocessing_queue"):
        assert second[table] == first[table]
    assert second["skipped"] == second["documents"]
    assert first["full"] + first["partial"] + first["failed"] > 0

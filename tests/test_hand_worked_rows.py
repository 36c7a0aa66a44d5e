"""Values of roster, branch and dead-letter operators on small hand-worked rows. All names are made up."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from blocks_builder import block, blocks_df

from berkas.operators import branches, forms, quality, rosters
from berkas.plans import rosters as roster_jobs

CELLS = "doc_key string, table_no int, row_index int, col_index int, seq long, page int, field string, content string, confidence double"


@pytest.fixture(scope="module")
def mapped(spark):
    """Named cells: a full row, one with a weak and an unscored cell, and one without a position."""
    return spark.createDataFrame([
        ("d", 1, 2, 2, 5, 1, "jawatan", "Pengerusi", 95.0), ("d", 1, 2, 3, 6, 1, "nama", "Ali", 73.0),
        ("d", 1, 3, 2, 7, 1, "jawatan", "Ahli", 99.0), ("d", 1, 3, 3, 8, 1, "nama", "Abu", None),
        ("d", 2, 1, 3, 9, 2, "nama", "Siti", 88.0),
    ], CELLS)


def test_pivoted_rows_and_their_confidence(mapped):
    rows = {(r.table_no, r.row_index): (r["values"], r.confidences) for r in rosters.pivot_rows(mapped).collect()}
    assert rows == {
        (1, 2): ({"jawatan": "Pengerusi", "nama": "Ali"}, {"jawatan": 95.0, "nama": 73.0}),
        (1, 3): ({"jawatan": "Ahli", "nama": "Abu"}, {"jawatan": 99.0, "nama": 0.0}),
        (2, 1): ({"nama": "Siti"}, {"nama": 88.0}),
    }
    scores = {(r.table_no, r.row_index): (r.confidence_score, r.n_cells) for r in rosters.row_confidence(mapped).collect()}
    assert scores == {(1, 2): (73.0, 2), (1, 3): (0.0, 2), (2, 1): (88.0, 1)}


def roster_blocks():
    """A table with a header and two rows; column 3 has a header that means nothing."""
    texts = {(1, 1): "Nama", (1, 2): "Jawatan", (1, 3): "Zzqx", (2, 1): "Ali", (2, 2): "Ahli", (2, 3): "?", (3, 1): "", (3, 2): "Ahli", (3, 3): "?"}
    weak = {(3, 2): 89.9}
    out = [block("d", 0, "t", "TABLE", children=[f"c{r}{c}" for r, c in texts])]
    for r, c in texts:
        out.append(block("d", len(out), f"c{r}{c}", "CELL", row=r, col=c, confidence=weak.get((r, c), 95.0), children=[f"w{r}{c}"]))
        out.append(block("d", len(out), f"w{r}{c}", "WORD", text=texts[r, c]))
    return out


def test_cells_are_triaged_by_their_own_header(spark):
    cleaned = rosters.cleaned_cells(rosters.roster_cells(blocks_df(spark, roster_blocks())))
    names = spark.createDataFrame([("Nama", "NAMA"), ("Jawatan", "JAWATAN"), ("Zzqx", None)], "header string, field string")
    got = {(r.row_index, r.col_index): (r.column_name, r.content, r.reason) for r in rosters.triage_cells(cleaned, names).collect()}
    assert got == {
        (2, 1): ("NAMA", "Ali", None), (2, 2): ("JAWATAN", "Ahli", None), (2, 3): ("Column_3", "?", "Column not in standard columns"),
        (3, 1): ("NAMA", "", "Empty or invalid content"), (3, 2): ("JAWATAN", "Ahli", "Low confidence score"),
        (3, 3): ("Column_3", "?", "Column not in standard columns"),
    }


def test_audit_counts_add_up(spark, monkeypatch):
    job = roster_jobs.RosterJob
    reasons = [None, None, "Column not in standard columns", "Low confidence score", "Empty or invalid content", "Low confidence score"]
    frames = {
        "triaged": spark.createDataFrame([("d", r) for r in reasons], "doc_key string, reason string"),
        "audit_members": spark.createDataFrame([("d",)], "doc_key string"),
        "docs": spark.createDataFrame([("d",), ("empty",)], "doc_key string"),
    }
    for name, frame in frames.items():
        monkeypatch.setattr(job, name, frame)
    assert {tuple(r) for r in roster_jobs.roster_cell_audit(spark, "unused").collect()} == {("d", 6, 2, 1, 2, 1, 1), ("empty", 0, 0, 0, 0, 0, 0)}


@pytest.fixture(scope="module")
def failures(spark):
    """One rejected form, one rejected roster row and one failed job."""
    rejects = spark.createDataFrame([("f", "nama", ["b", "a"], 1)], "doc_key string, family string, missing_fields array<string>, n_found int")
    resolved = spark.createDataFrame([("f", "nama", {"c": "x"})], "doc_key string, family string, values map<string,string>")
    rows = spark.createDataFrame([("r", 2, 3, 1, 50.5, "a | b")], "doc_key string, table_no int, row_index int, page int, confidence_score double, raw_text string")
    pivoted = spark.createDataFrame([("r", 2, 3, {"nama": "Ali"})], "doc_key string, table_no int, row_index int, values map<string,string>")
    return rejects, resolved, rows, pivoted, spark.createDataFrame([("j", "timed out")], "doc_key string, reason string")


def test_too_wide_values_fail_their_document(spark):
    schema = "doc_key string, family string, party_name string, party_id long, year_directory string, filename string, fields map<string,string>"
    rows = spark.createDataFrame([
        ("a", "undang", "p", 1, "2020", "f", {"alamat_berdaftar": "x" * 301}), ("b", "undang", "p", 1, "2020", "f", {"alamat_berdaftar": "x" * 300}),
        ("c", "pendaftaran", "p" * 151, 1, None, "f", {"alamat_berdaftar": "x" * 301}), ("d", "pendaftaran", "p", None, "2020", "f" * 255, {}),
    ], schema)
    got = {r.doc_key: r.violations for r in forms.contract_violations_all(rows).collect()}
    assert got == {"a": ["alamat_berdaftar"], "c": ["party_name", "year_directory"]}


def test_failed_documents_are_queued_once(spark):
    queue = spark.createDataFrame([(1, "a", "first", Decimal("1.50"), dt.datetime(2024, 1, 1))], "id long, s3_path string, reason string, extraction_confidence decimal(5,2), processed_at timestamp")
    outcomes = spark.createDataFrame([("a", "failed", "again", 9.0), ("b", "failed", "low", 79.995), ("c", "full", None, 99.0)], "doc_key string, outcome string, reason string, confidence double")
    assert {tuple(r) for r in quality.flag_documents(queue, outcomes).collect()} == {("a", "first", Decimal("1.50")), ("b", "low", Decimal("80.00"))}


def test_flagged_candidates_are_dropped(spark):
    parsed = spark.createDataFrame([("d", 1, 4, "1", False), ("d", 1, 5, "2", False), ("d", 2, 6, "1", False), ("d", 1, 7, "3", True)],
                                   "doc_key string, page int, row_index int, bil string, accepted boolean")
    lines = spark.createDataFrame([("d", 1, "x", "1"), ("d", 3, "y", "1"), ("e", 1, "z", "1")], "doc_key string, page int, line_id string, bil string")
    flagged = spark.createDataFrame([("d", "1", 1), ("d", "1", None), ("e", None, 1)], "s3_path string, bil string, page_number int")
    got = {tuple(r) for r in branches.drop_flagged_rows(parsed, lines, flagged).select("doc_key", "page", "bil", "origin", "locator").collect()}
    assert got == {("d", 1, "2", "table", "5"), ("d", 2, "1", "table", "6"), ("d", 3, "1", "line", "y"), ("e", 1, "1", "line", "z")}


def test_branches_per_party_and_region(spark):
    accepted = spark.createDataFrame([("p/1", "Johor", "ppm/1"), ("p/1", "Johor", "PPM/1"), ("p/2", "Johor", "PPM/2"), ("q/1", "Kedah", "PPM/3")],
                                     "doc_key string, state string, rujukan_ppm string")
    waiting = spark.createDataFrame([("p/1", None), ("p/3", "Johor"), ("p/3", None)], "doc_key string, state string")
    got = {tuple(r) for r in quality.party_branch_regions(accepted, waiting).select("party_name", "region", "n_branches", "n_references", "n_review", "n_documents").collect()}
    assert got == {("p", "Johor", 3, 2, 1, 3), ("p", None, 0, 0, 2, 2), ("q", "Kedah", 1, 1, 0, 1)}

"""Hand-worked cases of dead letters that repeat, the member register and the comparisons. All names are made up."""

import datetime as dt
import os
import uuid

from conftest import data_dir
from berkas.operators import rosters
from berkas.plans import branch_lists, rosters as roster_jobs

RECORDS = (
    "id long, s3_bucket string, s3_key string, page_number int, row_number int, error_type string, error_message string, error_details string, "
    "confidence_score double, raw_text string, processed_at timestamp, is_reviewed boolean, reviewed_by string, reviewed_at timestamp, "
    "resolution_notes string, sijil_type string, retry_count int"
)
FAILURES = (
    "doc_key string, family string, error_type string, error_message string, page_number int, table_no int, row_index int, "
    "confidence_score double, raw_text string, details string"
)
LOW = "Missing mandatory fields or low confidence"


def record(id, key, message, kind=None, page=None, row=None, retries=None):
    return (id, "b", key, page, row, "LOW_CONFIDENCE", message, None, None, None, dt.datetime(2024, 1, id), id == 1, None, None, None, kind, retries)


def failure(key, family, error, page=None, table=None, row=None):
    message = {"MISSING_MANDATORY_FIELDS": "Missing mandatory fields: z", "LOW_CONFIDENCE": LOW}.get(error, "timed out")
    return key, family, error, message, page, table, row, None, None, "{}"


def test_register_takes_the_latest_value_of_each_column(spark):
    cells = spark.createDataFrame([
        ("d1", 1, 2, 1, 1, "NAMA", "Ali", None), ("d1", 1, 2, 2, 2, "NO_KP", "1", None), ("d1", 1, 2, 3, 3, "TELEFON", "05", None),
        ("d1", 1, 2, 5, 4, "JAWATAN", "Ketua", None), ("d1", 1, 2, 4, 5, "JAWATAN", "Ahli", None), ("d1", 1, 3, 1, 6, "NAMA", "Abu", None),
        ("d2", 1, 2, 1, 1, "NAMA", "Ali", None), ("d2", 1, 2, 2, 2, "NO_KP", "1", None), ("d2", 1, 2, 3, 3, "JAWATAN", "Setiausaha", None),
        ("d2", 1, 2, 4, 4, "TELEFON", "06", "Low confidence score"),
    ], "doc_key string, table_no int, row_index int, col_index int, seq long, column_name string, content string, reason string")
    docs = spark.createDataFrame([("d1", "2020", None, 2), ("d2", "2020", None, 1)], "doc_key string, year_directory string, party_line string, received_at int")
    entries = rosters.register_entries(cells, docs)
    once = rosters.merge_register(entries.limit(0), entries)
    for register in (once, rosters.merge_register(once, entries)):
        row, = register.collect()
        assert (row.jawatan.value, row.telepon.value, row.pdf_location.value, row.parti) == ("Ketua", "05", "d1", None)


def test_branch_state_is_new_once(spark, scratch):
    state = os.path.join(scratch, f"branches-{uuid.uuid4().hex}")
    first = {r.s3_path: r[1:5] for r in branch_lists.branch_list_state(spark, data_dir("sf0.01"), state).collect()}
    second = branch_lists.branch_list_state(spark, data_dir("sf0.01"), state).collect()
    assert first == {r.s3_path: r[1:5] for r in second} and not any(r.is_new for r in second)


def test_processed_rosters_are_not_read(spark):
    job = roster_jobs.RosterJob.pending(spark, data_dir("sf0.1"))
    every = roster_jobs.RosterJob(spark, data_dir("sf0.1")).docs
    read = job.doc_blocks.select("doc_key").distinct()
    assert read.join(job.processed, "doc_key").count() == 0 < read.count() < every.count()

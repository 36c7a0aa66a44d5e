"""Dead-letter jobs: gathering rejects with their context, applying reviewer decisions,
the review queue and the backlog report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.operators import forms
from berkas.operators import review as RV
from berkas.operators import rosters as R
from berkas.plans import runs
from berkas.plans.certificates import CertificateJob
from berkas.plans.context import Job
from berkas.plans.rosters import RosterJob
from berkas.sources import ocr, store


def _rejects(spark: SparkSession, root: str):
    certs = CertificateJob(spark, root)
    resolved = certs.resolved(certs.with_blocks(certs.all_cert_routes))
    rosters = RosterJob.sharing(certs)
    failed = ocr.failed_jobs(certs.jobs)
    return resolved, rosters, failed


def gather_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    resolved, rosters, failed = _rejects(spark, root)
    return RV.gather_dead_letters(forms.form_rejects(resolved), R.roster_rejects(rosters.rows), failed)


def error_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _payloads(*_rejects(spark, root))


def _payloads(resolved: DataFrame, rosters: RosterJob, failed: DataFrame) -> DataFrame:
    return RV.error_payloads(
        forms.form_rejects(resolved), resolved, R.roster_rejects(rosters.rows), R.pivot_rows(rosters.mapped),
        failed,
    )


def save_dead_letters(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Save all failures in the dead-letter table of the state below ``state_dir``.

    One row per failure with the stored record it repeats, its retries and its context.
    """
    state_dir = state_dir or store.scratch_folder(spark, "dead-letters")
    resolved, rosters, failed = _rejects(spark, root)
    gathered = RV.gather_dead_letters(forms.form_rejects(resolved), R.roster_rejects(rosters.rows), failed)
    failures = RV.with_context(gathered, _payloads(resolved, rosters, failed))
    state = runs.open_state(spark, root, state_dir)
    change, matched = runs.dead_letter_change(state, failures)
    state.save({"dead_letters": change})
    return matched.select(*RV.DEAD_LETTER_KEY, "stored_id", "retry_count", F.col("details").alias("error_details"))


def certificate_dead_letter_retries(spark: SparkSession, root: str) -> DataFrame:
    t = Job(spark, root).t
    return RV.certificate_retries(t.dead_letters, t.processed_files)


def reviewed(job: Job) -> DataFrame:
    return RV.mark_reviewed(job.t.dead_letters, job.t.review_decisions)


def mark_reviewed(spark: SparkSession, root: str) -> DataFrame:
    return reviewed(Job(spark, root)).select("id", "is_reviewed", "reviewed_by", "reviewed_at", "resolution_notes")


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return RV.review_queue(reviewed(Job(spark, root)))


def review_backlog(spark: SparkSession, root: str) -> DataFrame:
    return RV.review_backlog(reviewed(Job(spark, root)))


# DuckDB statements over the input tables (registered as views by name) that state the
# results of the jobs above independently; the tests compare both.

REVIEWED_SQL_CTE = """
dec AS (
    SELECT id, reviewed_by, reviewed_at, resolution_notes,
           row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM review_decisions)
),
reviewed AS (
    SELECT d.id, d.s3_key, d.error_type, d.error_message, d.processed_at, d.sijil_type,
           CASE WHEN x.id IS NOT NULL THEN true ELSE d.is_reviewed END AS is_reviewed,
           CASE WHEN x.id IS NOT NULL THEN x.reviewed_by ELSE d.reviewed_by END AS reviewed_by,
           CASE WHEN x.id IS NOT NULL THEN x.reviewed_at ELSE d.reviewed_at END AS reviewed_at,
           CASE WHEN x.id IS NOT NULL THEN x.resolution_notes ELSE d.resolution_notes END AS resolution_notes
    FROM dead_letters d LEFT JOIN (SELECT * FROM dec WHERE rn = 1) x USING (id)
)
"""

MARK_REVIEWED_SQL = f"""
WITH {REVIEWED_SQL_CTE}
SELECT id, is_reviewed, reviewed_by, reviewed_at, resolution_notes FROM reviewed
"""

REVIEW_QUEUE_SQL = f"""
WITH {REVIEWED_SQL_CTE}
SELECT row_number() OVER (ORDER BY processed_at DESC NULLS LAST, id) AS rank, id, s3_key, error_type,
       error_message, processed_at
FROM reviewed WHERE is_reviewed IS NOT TRUE
"""

REVIEW_BACKLOG_SQL = f"""
WITH {REVIEWED_SQL_CTE}
SELECT error_type, sijil_type, count(*) AS n_records,
       count(*) FILTER (WHERE is_reviewed IS NOT TRUE) AS n_unreviewed,
       count(DISTINCT s3_key) AS n_documents,
       count(*) - count(DISTINCT (s3_key, error_message)) AS n_repeats,
       min(processed_at) FILTER (WHERE is_reviewed IS NOT TRUE) AS oldest_unreviewed
FROM reviewed GROUP BY 1, 2
"""

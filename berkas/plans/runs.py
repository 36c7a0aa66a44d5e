"""Full runs that write their results and state, as a scheduled pipeline would.

A run reads its inputs from ``root`` and its state (ledger, dead letters, queues) from
``state_dir``, or from ``root`` on a first run. It extracts the documents that the ledger
does not mark as finished and saves, in one commit,

* their accepted rows in the family's result table,
* one dead letter per cause; a repeated cause counts a retry instead of adding a record,
* their ledger rows.

A run that dies before its commit is simply redone, and a rerun adds nothing. Each run
returns a small report of what the tables hold.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas import presets
from berkas.operators import corpus
from berkas.operators import forms
from berkas.operators import quality as Q
from berkas.operators import review as RV
from berkas.operators import rosters as R
from berkas.plans import constitutions
from berkas.plans.branch_lists import BranchJob
from berkas.plans.certificates import FAMILIES, CertificateJob, all_accepted
from berkas.plans.context import Job
from berkas.plans.rosters import RosterJob
from berkas.session import checkpoint_dir
from berkas.sources import ocr, store
from berkas.sources.state import Change, State


def open_state(spark: SparkSession, root: str, state_dir: str) -> State:
    checkpoint_dir(spark)
    return State(spark, state_dir, Job(spark, root).t)


def run_time(run_ts: _dt.datetime | None = None) -> _dt.datetime:
    return run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _report(state: State, names: list[str], **more: int) -> DataFrame:
    counts = {name: state.read(name).count() if state.has(name) else 0 for name in names} | more
    return state.spark.createDataFrame(sorted(counts.items()), "output string, rows bigint")


class Extraction(NamedTuple):
    """What a job made of some documents.

    ``results`` has the rows of each result table, ``done`` the finished documents with their
    ledger type, and ``failures`` the dead letters with their context.
    """

    results: dict[str, DataFrame]
    done: DataFrame
    failures: DataFrame


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def together(found: list[Extraction]) -> Extraction:
    results = {name: rows for f in found for name, rows in f.results.items()}
    return Extraction(results, _union([f.done for f in found]), _union([f.failures for f in found]).dropDuplicates(RV.DEAD_LETTER_KEY))


def _failed_jobs(job: Job, docs: DataFrame) -> DataFrame:
    failed = ocr.failed_jobs(job.jobs).join(docs.select("doc_key"), "doc_key", "left_semi")
    return RV.failed_job_dead_letters(failed)


def extract_certificates(job: CertificateJob, run_ts: _dt.datetime) -> Extraction:
    """All eight certificate families. Rows that break their table's column widths go to the
    dead letters instead of the results; their documents count as finished all the same."""
    rows = job.materialize(all_accepted(job))
    bad = job.materialize(forms.contract_violations_all(rows))
    saved = job.materialize(rows.join(bad, ["doc_key", "family"], "left_anti"))
    results = {}
    for family in FAMILIES:
        fields = [F.col("fields")[c].alias(c) for c in presets.FORM_COLUMNS[family]]
        own = saved.filter(F.col("family") == family).select("doc_key", "party_name", "year_directory", "filename", "party_id", *fields)
        results[family] = store.with_audit(own, ["doc_key"], run_ts)
    rejects = job.materialize(forms.form_rejects(job.all_resolved))
    letters = [RV.contract_dead_letters(bad), RV.form_dead_letters(rejects), _failed_jobs(job, job.unprocessed(job.all_cert_routes))]
    failures = RV.with_context(_union(letters).dropDuplicates(RV.DEAD_LETTER_KEY), RV.form_payloads(rejects, job.all_resolved))
    return Extraction(results, rows.select("doc_key", RV.ledger_type().alias("sijil_type"), "year_directory"), failures)


def extract_rosters(job: RosterJob, run_ts: _dt.datetime) -> Extraction:
    """Committee members. A roster with at least one data row, accepted or not, is finished;
    one without any is recorded once as an extraction failure."""
    # members, rejects and their context all read the named cells and the rows made of them
    job.mapped = job.materialize(job.mapped)
    job.rows = rows = job.materialize(job.rows)
    rejects = R.roster_rejects(rows)
    with_rows = job.materialize(rows.select("doc_key").distinct())
    empty = job.docs.join(with_rows, "doc_key", "left_anti").select("doc_key", F.lit("Roster has no data rows").alias("reason"))
    letters = [
        RV.roster_dead_letters(rejects),
        RV.failed_job_dead_letters(empty).withColumn("family", F.lit("ajk")),
        _failed_jobs(job, job.unprocessed(job.roster_docs)),
    ]
    failures = RV.with_context(_union(letters).dropDuplicates(RV.DEAD_LETTER_KEY), RV.roster_payloads(rejects, R.pivot_rows(job.mapped)))
    # the ledger records the result pages of each finished roster
    pages = ocr.job_pages(job.t.ocr_responses).groupBy("doc_key").agg(
        F.count_distinct("response_no").cast("int").alias("total_pages"),
        F.max("response_no").cast("int").alias("last_processed_page"),
    ).withColumn("processed_pages", F.col("total_pages"))
    done = with_rows.join(pages, "doc_key", "left").join(job.docs.select("doc_key", "year_directory"), "doc_key").select(
        "doc_key", F.lit(presets.LEDGER_TYPE["ajk"]).alias("sijil_type"), "year_directory",
        "total_pages", "processed_pages", "last_processed_page",
    )
    return Extraction({"ajk": store.with_audit(job.members(), ["doc_key", "table_no", "row_index"], run_ts)}, done, failures)


def extract_constitutions(job: Job, run_ts: _dt.datetime, texts: DataFrame | None = None) -> Extraction:
    texts = job.materialize(constitutions.texts(job)) if texts is None else texts
    failures = _failed_jobs(job, job.unprocessed(job.constitution_docs)).withColumn("family", F.lit("perlembagaan"))
    failures = failures.withColumn("details", F.to_json(F.struct(F.col("error_message").alias("error"))))
    done = texts.select("doc_key", F.lit(presets.LEDGER_TYPE["perlembagaan"]).alias("sijil_type"), "year_directory")
    return Extraction({"perlembagaan": store.with_audit(texts, ["doc_key"], run_ts)}, done, failures)


def extraction_changes(state: State, found: Extraction, run_ts: _dt.datetime, documents: DataFrame | None = None,
                       ledger: DataFrame | None = None) -> dict[str, Change]:
    """The changes that save ``found``.

    ``documents`` (doc_key) are those whose earlier results and ledger rows are replaced, by
    default the finished ones, and ``ledger`` their ledger rows before.
    """
    done = found.done.dropDuplicates(["doc_key"]).checkpoint()
    documents = done.select("doc_key") if documents is None else documents
    paths = documents.withColumnRenamed("doc_key", "s3_path")
    ledger = state.read("processed_files").join(paths, "s3_path", "left_semi") if ledger is None else ledger
    changes = {f"results/{name}": Change(rows, documents) for name, rows in found.results.items()}
    changes["processed_files"] = Change(RV.ledger_snapshot(ledger, done, run_ts), paths)
    return changes | {"dead_letters": dead_letter_change(state, found.failures, run_ts)[0]}


def dead_letter_change(state: State, failures: DataFrame, run_ts: _dt.datetime | None = None) -> tuple[Change, DataFrame]:
    """The change that saves ``failures``, and the failures with the records they repeat."""
    failures = failures.checkpoint()
    keys = failures.select(F.col("doc_key").alias("s3_key")).distinct()
    current = state.read("dead_letters").join(keys, "s3_key", "left_semi").checkpoint()
    matched = RV.match_stored(current, failures).checkpoint()
    return Change(RV.dead_letter_snapshot(current, matched, run_ts), keys), matched


def _save(state: State, found: Extraction, run_ts: _dt.datetime, **more: int) -> DataFrame:
    state = state.save(extraction_changes(state, found, run_ts))
    return _report(state, [*(f"results/{name}" for name in found.results), "dead_letters", "processed_files"], **more)


def run_certificates(spark: SparkSession, root: str, state_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Extract all eight certificate families, save, record rejects and failures, mark done."""
    run_ts, state = run_time(run_ts), open_state(spark, root, state_dir)
    job = CertificateJob(spark, root, overrides={"processed_files": state.read("processed_files")})
    return _save(state, extract_certificates(job, run_ts), run_ts)


def run_rosters(spark: SparkSession, root: str, state_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Extract committee members, save them, send rejected rows to review, mark done."""
    run_ts, state = run_time(run_ts), open_state(spark, root, state_dir)
    job = RosterJob.pending(spark, root, overrides={"processed_files": state.read("processed_files")})
    return _save(state, extract_rosters(job, run_ts), run_ts)


def run_constitutions(spark: SparkSession, root: str, state_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Rebuild constitution texts, save and export them, record failed jobs, mark done."""
    run_ts, state = run_time(run_ts), open_state(spark, root, state_dir)
    job = Job(spark, root, overrides={"processed_files": state.read("processed_files")})
    texts = job.materialize(constitutions.texts(job))
    # each run exports into its own folder; a document is exported by the run that made it
    exported = store.export_text(texts, store.new_folder(os.path.join(state_dir, "texts"), "run")).count()
    return _save(state, extract_constitutions(job, run_ts, texts), run_ts, texts=exported)


def run_register_parties(spark: SparkSession, root: str, state_dir: str,
                         run_ts: _dt.datetime | None = None) -> DataFrame:
    """Save the next party dimension: new folders get dense ids and the run's times."""
    run_ts, state = run_time(run_ts), open_state(spark, root, state_dir)
    registry = state.read("party_registry")
    nxt = corpus.register_parties(state.inputs.object_keys, registry)
    old = registry.select("id", "created_date", "modified_date")
    ts = F.lit(run_ts).cast("timestamp")
    full = nxt.join(old, "id", "left").select(
        "id", "s3_party_name", "party_name",
        F.coalesce("created_date", ts).alias("created_date"), F.coalesce("modified_date", ts).alias("modified_date"),
    )
    return _report(state.save({"party_registry": Change(full)}), ["party_registry"])


def run_tagged_rosters(spark: SparkSession, root: str, state_dir: str,
                       run_ts: _dt.datetime | None = None) -> DataFrame:
    """Save tagged-text members in their result table with the document path and audit
    columns; a rerun adds nothing."""
    from berkas.plans import tagged

    run_ts, state = run_time(run_ts), open_state(spark, root, state_dir)
    members = tagged.tagged_rosters(spark, root).withColumn("path", F.col("doc_key"))
    rows = store.with_audit(members, ["doc_key", "table_no", "row_no"], run_ts).checkpoint()
    state = state.save({"results/tagged_ajk": Change(rows, rows.select("doc_key").distinct())})
    return _report(state, ["results/tagged_ajk"])


def run_apply_reviews(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Apply reviewer decisions to the dead letters; every other column stays as it was.
    Only the parts that hold a reviewed document are written."""
    state = open_state(spark, root, state_dir)
    current, decisions = state.read("dead_letters"), state.inputs.review_decisions
    keys = current.join(decisions.select("id"), "id", "left_semi").select("s3_key").distinct().checkpoint()
    reviewed = RV.mark_reviewed(current.join(keys, "s3_key", "left_semi"), decisions)
    state = state.save({"dead_letters": Change(reviewed, keys)})
    return _report(state, ["dead_letters"], reviewed=state.read("dead_letters").filter("is_reviewed").count())


BRANCH_TABLES = ("stored_branches", "flagged_branches", "reprocessing_queue")


def branch_changes(job: BranchJob, outcomes: DataFrame, run_ts: _dt.datetime) -> dict[str, Change]:
    """What a branch-list run saves of the documents that it did not skip: accepted rows,
    review rows and failed documents."""
    ts = F.lit(run_ts).cast("timestamp")
    rows = job.accepted.join(outcomes.filter("saves_rows").select("doc_key"), "doc_key", "left_semi")
    review = job.review.join(outcomes.filter("saves_review").select("doc_key"), "doc_key", "left_semi")
    stored = rows.select(
        F.xxhash64("doc_key", "table_order", "row_index").alias("id"), F.col("doc_key").alias("s3_path"),
        "bil", "rujukan_ppm", "nama_cawangan", "alamat_cawangan", "state", ts.alias("processed_at"),
    )
    flagged = review.select(
        F.xxhash64("doc_key", "bil", "page").alias("id"), F.col("doc_key").alias("s3_path"),
        F.col("page").alias("page_number"), "row_index", "raw_column_1_text", "bil", "raw_column_2_text",
        "parsed_rujukan_ppm", "raw_column_3_text", "parsed_nama_cawangan", "raw_column_4_text",
        "parsed_alamat_cawangan", "state", "reason", ts.alias("processed_at"),
    )
    queued = Q.queue_snapshot(job.t.reprocessing_queue.limit(0), outcomes, run_ts)
    documents = outcomes.filter("outcome != 'skipped'").select(F.col("doc_key").alias("s3_path"))
    return {name: Change(frame, documents) for name, frame in zip(BRANCH_TABLES, (stored, flagged, queued))}


def run_branch_lists(spark: SparkSession, root: str, state_dir: str,
                     run_ts: _dt.datetime | None = None) -> DataFrame:
    """The branch-list run over saved state. Documents already stored, flagged or queued are
    skipped before their blocks are read; accepted rows of passing documents, their review
    rows and failed documents are saved together. A second run over the same inputs adds
    nothing. Returns the run report."""
    run_ts, state = run_time(run_ts), open_state(spark, root, state_dir)
    job = BranchJob.pending(spark, root, overrides={name: state.read(name) for name in BRANCH_TABLES})
    outcomes = job.outcomes.checkpoint()
    report = Q.run_summary(outcomes).first().asDict()
    state = state.save(branch_changes(job, outcomes, run_ts))
    return _report(state, list(BRANCH_TABLES), **{k: int(report[k]) for k in ("documents", "full", "partial", "failed", "skipped")})

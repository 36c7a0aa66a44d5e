"""Document confidence, the branch-list document gate and the extraction reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berkas import presets
from berkas.operators import branches as BR


def contributing_ids(structure: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Blocks that fed a document's rows: table cells, their text blocks, flagged loose lines."""
    cells = structure.select("doc_key", F.col("cell_id").alias("block_id"))
    texts = BR.table_text_ids(structure)
    lines = review_lines.filter(F.col("phase") == 2).select("doc_key", F.col("line_id").alias("block_id"))
    return cells.unionByName(texts).unionByName(lines).distinct()


def document_confidence(blocks: DataFrame, docs: DataFrame, structure: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Mean OCR confidence of contributing blocks, else of all LINEs and WORDs, else 0."""
    conf = blocks.select("doc_key", "block_id", "confidence")
    used = contributing_ids(structure, review_lines).join(conf, ["doc_key", "block_id"], "left")
    per_doc = used.groupBy("doc_key").agg(
        F.avg("confidence").alias("_used_mean"), F.count("*").alias("n_blocks")
    )
    text_mean = blocks.filter(F.col("block_type").isin("LINE", "WORD")).groupBy("doc_key").agg(
        F.avg("confidence").alias("_text_mean")
    )
    out = docs.select("doc_key").join(per_doc, "doc_key", "left").join(text_mean, "doc_key", "left")
    confidence = F.when(
        F.coalesce(F.col("n_blocks"), F.lit(0)) > 0, F.coalesce("_used_mean", F.lit(0.0))
    ).otherwise(F.coalesce("_text_mean", F.lit(0.0)))
    return out.select(
        "doc_key", confidence.cast("double").alias("confidence"),
        F.coalesce("n_blocks", F.lit(0)).cast("bigint").alias("n_blocks"),
    )


def document_flags(accepted: DataFrame, review: DataFrame) -> DataFrame:
    """Per document: accepted and review row counts, whether it has problems and whether
    it is partial (both kinds of rows)."""
    a = accepted.select("doc_key", F.lit(1).alias("_a"), F.lit(0).alias("_r"))
    r = review.select("doc_key", F.lit(0).alias("_a"), F.lit(1).alias("_r"))
    counts = a.unionByName(r).groupBy("doc_key").agg(
        F.sum("_a").cast("bigint").alias("n_accepted"), F.sum("_r").cast("bigint").alias("n_review")
    )
    return counts.select(
        "doc_key", "n_accepted", "n_review", (F.col("n_review") > 0).alias("has_problems"),
        ((F.col("n_accepted") > 0) & (F.col("n_review") > 0)).alias("is_partial"),
    )


def _two_decimals(c) -> F.Column:
    # DecimalFormat rounds the exact binary value half-to-even, as Python's format does
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def document_outcomes(
    docs: DataFrame,
    jobs: DataFrame,
    confidence: DataFrame,
    accepted: DataFrame,
    review: DataFrame,
    skip_paths: DataFrame,
) -> DataFrame:
    """Skipped, failed, partial or full per branch-list document, and what gets saved.

    ``docs``: branch-list documents with OCR results (``doc_key, party_name``);
    ``jobs``: latest job status per document; ``skip_paths``: ``s3_path`` of earlier state.
    """
    flags = document_flags(accepted, review).select("doc_key", "n_accepted", "n_review")
    skip = skip_paths.select(F.col("s3_path").alias("doc_key"), F.lit(True).alias("_skip")).distinct()
    d = (
        docs.join(jobs.select("doc_key", "job_status", "status_message"), "doc_key", "left")
        .join(confidence.select("doc_key", "confidence"), "doc_key", "left")
        .join(flags, "doc_key", "left")
        .join(skip, "doc_key", "left")
        .withColumns({
            "n_accepted": F.coalesce("n_accepted", F.lit(0)).cast("bigint"),
            "n_review": F.coalesce("n_review", F.lit(0)).cast("bigint"),
            "_good": F.coalesce(F.col("job_status").isin(presets.GOOD_JOB_STATES), F.lit(False)),
            "confidence": F.coalesce("confidence", F.lit(0.0)),
        })
    )
    skipped = F.coalesce(F.col("_skip"), F.lit(False))
    low = F.col("confidence") < presets.DOC_CONFIDENCE_MIN
    acc, rev = F.col("n_accepted") > 0, F.col("n_review") > 0
    outcome = (
        F.when(skipped, "skipped").when(~F.col("_good"), "failed").when(low, "failed")
        .when(acc & ~rev, "full").when(acc & rev, "partial").otherwise("failed")
    )
    reason = (
        F.when(skipped, F.lit(None))
        .when(~F.col("_good"), F.concat(F.lit("Processing failed: "), F.coalesce("status_message", F.lit(""))))
        .when(low, F.concat(
            F.lit("Overall extraction confidence ("), _two_decimals("confidence"),
            F.lit(f"%) below threshold ({presets.DOC_CONFIDENCE_MIN}%)"),
        ))
        .when(acc, F.lit(None))
        .when(F.col("confidence") < presets.DOC_CONFIDENCE_HIGH, F.lit(presets.NO_DATA))
        .otherwise(F.lit(presets.HIGH_CONFIDENCE_NO_DATA))
    )
    confidence_out = F.when(~skipped & ~F.col("_good"), F.lit(0.0)).otherwise(F.col("confidence"))
    saves_rows = ~skipped & F.col("_good") & ~low & acc
    saves_review = ~skipped & F.col("_good") & ~low & rev
    return d.select(
        "doc_key", "party_name", outcome.alias("outcome"), reason.cast("string").alias("reason"),
        confidence_out.cast("double").alias("confidence"), "n_accepted", "n_review",
        saves_rows.alias("saves_rows"), saves_review.alias("saves_review"),
    )


def _pct(num, den) -> F.Column:
    return F.try_divide(F.lit(100.0) * num, den)


def party_summary(outcomes: DataFrame) -> DataFrame:
    """Per-party report: outcomes, row counts, rates and quality bands."""

    def count_of(o):
        return F.count_if(F.col("outcome") == o)

    not_skipped = F.col("outcome") != "skipped"
    agg = outcomes.groupBy("party_name").agg(
        F.count("*").alias("documents"),
        count_of("full").alias("full"), count_of("partial").alias("partial"),
        count_of("failed").alias("failed"), count_of("skipped").alias("skipped"),
        F.coalesce(F.sum(F.when(not_skipped, F.col("n_accepted"))), F.lit(0)).cast("bigint").alias("accepted_rows"),
        F.coalesce(F.sum(F.when(not_skipped, F.col("n_review"))), F.lit(0)).cast("bigint").alias("review_rows"),
    )
    quality = F.when(
        F.col("accepted_rows") > 0, _pct(F.col("accepted_rows"), F.col("accepted_rows") + F.col("review_rows"))
    )
    success = _pct(F.col("full") + F.col("partial"), F.col("documents"))
    return agg.select(
        "party_name", "documents", "full", "partial", "failed", "skipped", "accepted_rows", "review_rows",
        _pct(F.col("full"), F.col("documents")).alias("full_rate"),
        _pct(F.col("partial"), F.col("documents")).alias("partial_rate"),
        _pct(F.col("failed"), F.col("documents")).alias("failed_rate"),
        success.alias("success_rate"),
        quality.alias("data_quality"),
        F.when(quality >= 80, "excellent").when(quality >= 70, "good").when(quality >= 50, "fair")
        .when(quality.isNotNull(), "poor").alias("quality_band"),
        F.when(success >= 80, "high").when(success >= 50, "medium").otherwise("low").alias("success_band"),
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    """One-row run report: documents found, outcome counts, saved rows and percentages."""
    o = F.col("outcome")
    agg = outcomes.agg(
        F.count("*").alias("documents"),
        F.count_if(o == "full").alias("full"), F.count_if(o == "partial").alias("partial"),
        F.count_if(o == "failed").alias("failed"), F.count_if(o == "skipped").alias("skipped"),
        F.count_if(F.col("saves_review") & (F.col("n_review") > 0)).alias("with_review"),
        F.coalesce(F.sum(F.when(F.col("saves_rows"), F.col("n_accepted"))), F.lit(0)).cast("bigint").alias("saved_rows"),
        F.coalesce(F.sum(F.when(F.col("saves_review"), F.col("n_review"))), F.lit(0)).cast("bigint").alias("saved_review_rows"),
    )
    docs = F.col("documents")
    return agg.select(
        "documents", "full", "partial", "failed", "skipped", "with_review", "saved_rows", "saved_review_rows",
        _pct(F.col("full"), docs).alias("full_rate"),
        _pct(F.col("skipped"), docs).alias("skipped_rate"),
        _pct(F.col("failed"), docs).alias("failed_rate"),
        _pct(F.col("with_review"), docs).alias("review_rate"),
        _pct(F.col("partial"), docs).alias("partial_rate"),
    )


def party_branch_regions(accepted: DataFrame, review: DataFrame) -> DataFrame:
    """Branches per party and region, distinct references, review rows and documents."""
    party = F.substring_index("doc_key", "/", 1)
    a = accepted.select(
        party.alias("party_name"), F.col("state").alias("region"), "doc_key",
        F.upper("rujukan_ppm").alias("_ref"), F.lit(1).alias("_a"), F.lit(0).alias("_r"),
    )
    r = review.select(
        party.alias("party_name"), F.col("state").alias("region"), "doc_key",
        F.lit(None).cast("string").alias("_ref"), F.lit(0).alias("_a"), F.lit(1).alias("_r"),
    )
    return a.unionByName(r).groupBy("party_name", "region").agg(
        F.sum("_a").cast("bigint").alias("n_branches"),
        F.count_distinct("_ref").alias("n_references"),
        F.sum("_r").cast("bigint").alias("n_review"),
        F.count_distinct("doc_key").alias("n_documents"),
    )


def flag_documents(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next reprocessing-queue snapshot: failed documents added once, first reason kept."""
    failed = outcomes.filter(F.col("outcome") == "failed").select(
        F.col("doc_key").alias("s3_path"), "reason",
        F.round(F.col("confidence").cast("decimal(20,10)"), 2).cast("decimal(5,2)").alias("extraction_confidence"),
    )
    existing = queue.select("s3_path", "reason", "extraction_confidence")
    new = failed.join(existing.select("s3_path"), "s3_path", "left_anti")
    return existing.unionByName(new)


def queue_snapshot(queue: DataFrame, outcomes: DataFrame, run_ts=None) -> DataFrame:
    """Full next reprocessing queue: existing rows keep id, reason and time; failed
    documents not queued yet are added with a key-derived id and the run's time."""
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    nxt = flag_documents(queue, outcomes)
    old = queue.select(F.col("s3_path").alias("_p"), "id", "processed_at")
    out = nxt.join(old, nxt.s3_path == old._p, "left")
    new = F.col("_p").isNull()
    return out.select(
        F.when(new, F.xxhash64("s3_path")).otherwise(F.col("id")).alias("id"),
        "s3_path", "reason", "extraction_confidence",
        F.when(new, ts).otherwise(F.col("processed_at")).alias("processed_at"),
    )


def branch_region_changes(stored: DataFrame) -> DataFrame:
    """Per party, region and branch-list year: branches, and how they changed since the
    party's previous branch-list year.

    A branch is its upper-cased, trimmed registry reference; the year is the numeric year
    folder of its document. Each year's branches are compared with the previous year's
    by a full outer equi-join on (party, region, year, reference), so a large party
    spreads over many tasks; the window that finds the previous year runs over distinct
    (party, year) rows only. A NULL region is its own group.
    """
    from pyspark.sql import Window

    from berkas.functions import text as tx

    segs = F.split("s3_path", "/", -1)
    year = F.get(segs, 3)
    ref = F.upper(tx.strip("rujukan_ppm"))
    m = stored.select(
        F.get(segs, 0).alias("party_name"), F.col("state").alias("region"),
        F.when(year.rlike("^[0-9]+$"), year.try_cast("int")).alias("year"), ref.alias("reference"),
    ).filter(F.col("year").isNotNull() & (F.coalesce(F.col("reference"), F.lit("")) != "")).distinct()
    years = m.select("party_name", "year").distinct().withColumn(
        "previous_year", F.lag("year").over(Window.partitionBy("party_name").orderBy("year"))
    )
    # each branch of a year, carried forward to the party's next branch-list year
    following = years.filter(F.col("previous_year").isNotNull()).select(
        "party_name", F.col("previous_year").alias("year"), F.col("year").alias("_next")
    )
    before = m.join(following, ["party_name", "year"], "inner").select(
        F.col("party_name").alias("_p"), F.col("region").alias("_r"), F.col("_next").alias("_y"),
        F.col("reference").alias("_ref"), F.lit(True).alias("_before"),
    )
    cur = m.withColumn("_now", F.lit(True))
    # NULL regions are one group, so the region is matched NULL-safely
    cond = (
        (cur.party_name == before._p) & (cur.year == before._y) & (cur.reference == before._ref)
        & cur.region.eqNullSafe(before._r)
    )
    both = cur.join(before, cond, "full_outer").select(
        F.coalesce("party_name", "_p").alias("party_name"),
        F.when(F.col("_now").isNotNull(), F.col("region")).otherwise(F.col("_r")).alias("region"),
        F.coalesce("year", "_y").alias("year"), "_now", "_before",
    )
    now, was = F.coalesce("_now", F.lit(False)), F.coalesce("_before", F.lit(False))
    counts = both.groupBy("party_name", "region", "year").agg(
        F.count_if(now).alias("n_branches"),
        F.count_if(now & was).alias("n_kept"),
        F.count_if(now & ~was).alias("n_new"),
        F.count_if(~now & was).alias("n_gone"),
    )
    return counts.join(years, ["party_name", "year"], "inner").select(
        "party_name", "region", F.col("year").cast("int"), F.col("previous_year").cast("int"),
        "n_branches", "n_kept", "n_new", "n_gone",
    )

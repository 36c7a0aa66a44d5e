"""Corpus-wide OCR quality reports per document family.

Blocks are the largest frame, so each report first reduces them per document (a map-side
partial aggregation keyed by ``doc_key``) and only then joins the much smaller
document-to-family routing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.plans.context import Job
from berkas.plans.corpus import ROUTE_DOCUMENTS_SQL
from berkas.plans.ocr_blocks import BLOCKS_SQL_CTE, FAILED_JOBS_SQL
from berkas.sources import ocr

LOW_WORD_CONFIDENCE = 80.0
# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size
QUANTILE_ACCURACY = 10_000


def ocr_quality_by_family(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    routes = job.routes.select("doc_key", "family")
    word = F.col("block_type") == "WORD"
    per_doc = job.blocks.groupBy("doc_key").agg(
        F.count("*").alias("n_blocks"),
        F.sum("confidence").alias("conf_sum"),
        F.count("confidence").alias("conf_n"),
        F.count_if(word).alias("n_words"),
        F.count_if(word & (F.col("confidence") < LOW_WORD_CONFIDENCE)).alias("n_low_words"),
    )
    with_results = job.t.ocr_responses.select("doc_key").distinct().withColumn("_has", F.lit(1))
    failed = ocr.failed_jobs(job.jobs).select("doc_key").withColumn("_failed", F.lit(1))
    docs = routes.join(with_results, "doc_key", "left").join(failed, "doc_key", "left").join(per_doc, "doc_key", "left")
    agg = docs.groupBy("family").agg(
        F.count("*").alias("n_documents"),
        F.count("_has").alias("n_with_results"),
        F.count("_failed").alias("n_failed"),
        F.coalesce(F.sum("n_blocks"), F.lit(0)).cast("bigint").alias("n_blocks"),
        F.sum("conf_sum").alias("_cs"), F.sum("conf_n").alias("_cn"),
        F.sum("n_words").alias("_nw"), F.sum("n_low_words").alias("_nl"),
    )
    return agg.select(
        "family", "n_documents", "n_with_results", "n_failed", "n_blocks",
        F.when(F.col("_cn") > 0, F.col("_cs") / F.col("_cn")).alias("mean_confidence"),
        F.when(F.col("_nw") > 0, F.col("_nl") / F.col("_nw")).alias("low_word_share"),
    )


def confidence_quantiles(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    routes = job.routes.select("doc_key", "family")
    conf = job.blocks.filter(F.col("confidence").isNotNull()).select("doc_key", "block_type", "confidence")
    q = F.percentile_approx("confidence", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    agg = conf.join(routes, "doc_key", "inner").groupBy("family", "block_type").agg(
        F.count("*").alias("n_blocks"), q.alias("_q")
    )
    return agg.select(
        "family", "block_type", "n_blocks",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


# DuckDB statement over the input tables (registered as views by name) that states the
# family report independently; the tests compare both.

OCR_QUALITY_BY_FAMILY_SQL = f"""
WITH {BLOCKS_SQL_CTE},
routes AS ({ROUTE_DOCUMENTS_SQL}),
failed AS ({FAILED_JOBS_SQL}),
per_doc AS (
    SELECT doc_key, count(*) AS n_blocks, sum(confidence) AS cs, count(confidence) AS cn,
           count(*) FILTER (WHERE block_type = 'WORD') AS nw,
           count(*) FILTER (WHERE block_type = 'WORD' AND confidence < 80) AS nl
    FROM blocks GROUP BY 1
),
d AS (
    SELECT r.family, r.doc_key, r.doc_key IN (SELECT doc_key FROM ocr_responses) AS has,
           r.doc_key IN (SELECT doc_key FROM failed) AS failed, p.*
    FROM routes r LEFT JOIN per_doc p USING (doc_key)
)
SELECT family, count(*) AS n_documents, count(*) FILTER (WHERE has) AS n_with_results,
       count(*) FILTER (WHERE failed) AS n_failed, CAST(coalesce(sum(n_blocks), 0) AS BIGINT) AS n_blocks,
       CASE WHEN sum(cn) > 0 THEN sum(cs) / sum(cn) END AS mean_confidence,
       CASE WHEN sum(nw) > 0 THEN sum(nl) / sum(nw) END AS low_word_share
FROM d GROUP BY family
"""


def party_document_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per party and document family: documents in the inventory, with OCR results, with
    readable blocks, failed OCR jobs, marked processed in the ledger, and still pending
    (neither processed nor failed), to find parties whose filings are stuck.

    Document-level flags are computed once per document (small joins keyed by
    ``doc_key``) and only then counted per party, so a party holding a third of all
    documents is combined map-side.
    """
    job = Job(spark, root)
    routes = job.routes.select("doc_key", "family", "party_name")
    has = job.t.ocr_responses.select("doc_key").distinct().withColumn("_has", F.lit(True))
    readable = job.docs_with_blocks.withColumn("_blocks", F.lit(True))
    failed = ocr.failed_jobs(job.jobs).select("doc_key").withColumn("_failed", F.lit(True))
    done = job.processed.withColumn("_done", F.lit(True))
    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))

    d = (
        routes.join(has, "doc_key", "left").join(readable, "doc_key", "left")
        .join(failed, "doc_key", "left").join(done, "doc_key", "left")
    )
    return d.groupBy("party_name", "family").agg(
        F.count("*").alias("n_documents"),
        F.count_if(flag("_has")).alias("n_with_results"),
        F.count_if(flag("_blocks")).alias("n_readable"),
        F.count_if(flag("_failed")).alias("n_failed"),
        F.count_if(flag("_done")).alias("n_processed"),
        F.count_if(~flag("_done") & ~flag("_failed")).alias("n_pending"),
    )


PARTY_DOCUMENT_COVERAGE_SQL = f"""
WITH {BLOCKS_SQL_CTE},
routes AS ({ROUTE_DOCUMENTS_SQL}),
failed AS ({FAILED_JOBS_SQL}),
d AS (
    SELECT r.party_name, r.family,
           r.doc_key IN (SELECT doc_key FROM ocr_responses) AS has,
           r.doc_key IN (SELECT doc_key FROM blocks) AS readable,
           r.doc_key IN (SELECT doc_key FROM failed) AS failed,
           r.doc_key IN (SELECT s3_path FROM processed_files WHERE is_processed) AS done
    FROM routes r
)
SELECT party_name, family, count(*) AS n_documents, count(*) FILTER (WHERE has) AS n_with_results,
       count(*) FILTER (WHERE readable) AS n_readable, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE done) AS n_processed, count(*) FILTER (WHERE NOT done AND NOT failed) AS n_pending
FROM d GROUP BY 1, 2
"""

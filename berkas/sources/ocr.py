"""OCR result pages: job selection, block flattening and failed-job triage.

The raw ``ocr_responses`` table holds one row per job and result page with up to
1,000 blocks in a nested array. Everything downstream works per document, so the
pages are hash-partitioned by ``doc_key`` once (by the job-selection window) and
every later window, aggregation and ``(doc_key, ...)`` join reuses that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berkas import presets
from berkas.session import materialize

BLOCK_COLUMNS = [
    "doc_key", "job_id", "response_no", "seq", "block_id", "block_type", "page", "text",
    "confidence", "row_index", "col_index", "top", "query_text", "relationships",
]

_REL_TYPE = "array<struct<type:string,ids:array<string>>>"
GOOD_STATES = presets.GOOD_JOB_STATES


def block_count() -> F.Column:
    """Blocks on a result page (NULL without a block list), reading one leaf only.

    ``size(blocks)`` makes the scan read every field of every block; the size of the
    ``Id`` array is the same number, and nested schema pruning then reads only that
    leaf, a small fraction of the page payload."""
    return F.size("blocks.Id")


def pages_of(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Result pages whose values in the columns of ``keys`` are among its rows.

    Pages are compared by a 16-byte digest of those values. Digests of hundreds of thousands
    of documents are small enough to broadcast, so whole pages are not shuffled or sorted.
    """
    digest = F.unhex(F.md5(F.concat(*[F.md5(c) for c in keys.columns])))
    wanted = materialize(keys.select(digest.alias("_digest")).distinct())
    return responses.join(wanted, digest == F.col("_digest"), "left_semi")


def latest_job_pages(responses: DataFrame) -> DataFrame:
    """Result pages of each document's latest job, each ``(job_id, response_no)`` once.

    The latest job has the latest ``received_at``; ties go to the greater ``job_id``.
    Repeated pages are exact copies, so any one of them stands for all.
    """
    by_doc = Window.partitionBy("doc_key")
    pick = F.max(F.struct("received_at", "job_id")).over(by_doc)
    pages = responses.withColumn("_pick", pick).filter(F.col("job_id") == F.col("_pick.job_id")).drop("_pick")
    by_page = Window.partitionBy("doc_key", "job_id", "response_no").orderBy("received_at")
    return pages.withColumn("_copy", F.row_number().over(by_page)).filter("_copy = 1").drop("_copy")


def read_blocks(responses: DataFrame) -> DataFrame:
    """Flatten result pages into one row per block, numbered by ``seq`` per document.

    Only SUCCEEDED and PARTIAL_SUCCESS pages with a block list count. ``seq`` follows
    ``(response_no, position)`` across result pages; values are copied unchanged.

    The pages are chosen from narrow columns alone. Blocks are flattened where they are
    read, so no shuffle or sort ever holds a whole page, and then meet the chosen pages.
    """
    page = ["doc_key", "job_id", "response_no"]
    readable = F.col("job_status").isin(presets.GOOD_JOB_STATES)
    narrow = latest_job_pages(responses.select(*page, "received_at", "job_status", block_count().alias("_n")))
    before = Window.partitionBy("doc_key").orderBy("response_no").rowsBetween(Window.unboundedPreceding, -1)
    chosen = narrow.filter(readable & F.col("_n").isNotNull()).select(*page, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rows = responses.filter(readable & F.col("blocks").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    flat = rows.select(*page, "_row", F.posexplode("blocks").alias("_pos", "b")).repartition("doc_key")
    # of a page that was delivered again, the blocks of one row count
    one = F.min("_row").over(Window.partitionBy(*page))
    exploded = flat.join(chosen, page).withColumn("_one", one).filter(F.col("_row") == F.col("_one"))
    return exploded.select(
        "doc_key",
        "job_id",
        "response_no",
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("seq"),
        F.col("b.Id").alias("block_id"),
        F.col("b.BlockType").alias("block_type"),
        F.col("b.Page").alias("page"),
        F.col("b.Text").alias("text"),
        F.col("b.Confidence").alias("confidence"),
        F.col("b.RowIndex").alias("row_index"),
        F.col("b.ColumnIndex").alias("col_index"),
        F.col("b.Geometry.BoundingBox.Top").alias("top"),
        F.col("b.Query.Text").alias("query_text"),
        F.col("b.Relationships").cast(_REL_TYPE).alias("relationships"),
    )


def job_status(responses: DataFrame) -> DataFrame:
    """Per document: its latest job, that job's status and message, its block count, and
    the blocks on its readable pages (those the block reader flattens)."""
    pages = latest_job_pages(
        responses.select(
            "doc_key", "job_id", "response_no", "received_at", "job_status", "status_message",
            F.coalesce(block_count(), F.lit(0)).alias("_n"),
        )
    )
    pages = pages.withColumn("_n", F.greatest(F.col("_n"), F.lit(0)))
    readable = F.col("job_status").isin(GOOD_STATES)
    return pages.groupBy("doc_key", "job_id").agg(
        F.max_by("job_status", F.struct("received_at", "response_no")).alias("job_status"),
        F.max_by("status_message", F.struct("received_at", "response_no")).alias("status_message"),
        F.sum("_n").cast("bigint").alias("n_blocks"),
        F.sum(F.when(readable, F.col("_n")).otherwise(0)).cast("bigint").alias("n_good_blocks"),
    )


def split_failed_jobs(responses: DataFrame) -> DataFrame:
    """Documents whose latest OCR job failed, never finished or returned no block."""
    return failed_jobs(job_status(responses))


def failed_jobs(jobs: DataFrame) -> DataFrame:
    """Failed documents from a ``job_status`` summary (one row per document)."""
    reason = (
        F.when(F.col("job_status") == "FAILED",
               F.concat(F.lit("Processing failed: "), F.coalesce("status_message", F.lit(""))))
        .when(F.col("job_status") == "IN_PROGRESS", F.lit("OCR job did not finish"))
        .when(F.col("n_blocks") == 0, F.lit("No blocks returned"))
    )
    return (
        jobs.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("doc_key", "job_id", "job_status", "reason")
    )


def job_pages(responses: DataFrame) -> DataFrame:
    """``doc_key, job_id, response_no`` of each document's latest job, as the block reader
    takes them (readable status and a block list)."""
    pages = latest_job_pages(
        responses.select("doc_key", "job_id", "response_no", "received_at", "job_status",
                         block_count().alias("_n"))
    )
    return pages.filter(
        F.col("job_status").isin(presets.GOOD_JOB_STATES) & F.col("_n").isNotNull()
    ).select("doc_key", "job_id", "response_no")


# One result page as the OCR service returns it; ``{}`` stands for the block struct.
RESPONSE_FILE_SCHEMA = (
    "JobStatus STRING, StatusMessage STRING, NextToken STRING, "
    "DocumentMetadata STRUCT<Pages: INT>, Blocks ARRAY<STRUCT<{}>>"
)


def read_response_files(spark: SparkSession, root: str) -> DataFrame:
    """OCR results saved as one JSON file per document, ``<root>/<doc_key>.json``, each
    holding the list of result pages the service returned; shaped like ``ocr_responses``.

    Files are read whole (``wholetext``) and parsed with the declared schema; a file that
    does not parse gives a NULL block list, which the failed-job triage reports. The
    document key is the file path below ``root`` without ``.json``.
    """
    from berkas import schemas

    page = RESPONSE_FILE_SCHEMA.replace("{}", schemas.RAW_BLOCK)
    raw = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(root)
    base = F.regexp_replace(F.lit(root.rstrip("/") + "/"), r"^file:/*", "/")
    # input_file_name() is percent-encoded; '+' is literal there, so keep it through decoding
    decoded = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, r"^file:/*", "/")
    key = F.regexp_replace(F.substr(path, F.length(base) + 1), r"\.json$", "")
    parsed = raw.select(key.alias("doc_key"), F.from_json("value", f"ARRAY<STRUCT<{page}>>").alias("pages"))
    pages = parsed.select("doc_key", F.posexplode_outer("pages").alias("_i", "p"))
    return pages.select(
        "doc_key",
        F.concat(F.lit("file:"), F.col("doc_key")).alias("job_id"),
        (F.coalesce(F.col("_i"), F.lit(0)) + 1).cast("int").alias("response_no"),
        F.coalesce(F.col("p.JobStatus"), F.lit("FAILED")).alias("job_status"),
        F.when(F.col("p").isNull(), F.lit("Unreadable result file")).otherwise(F.col("p.StatusMessage")).alias("status_message"),
        F.col("p.NextToken").alias("next_token"),
        F.col("p.DocumentMetadata.Pages").alias("document_pages"),
        F.current_timestamp().alias("received_at"),
        F.col("p.Blocks").alias("blocks"),
    )

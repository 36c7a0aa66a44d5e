"""Jobs over the flattened OCR blocks of every document.

Each function takes ``(spark, root)``, where ``root`` is the folder holding the input
tables, and returns the lazily planned result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.operators import blocks as B
from berkas.operators import reflow
from berkas.plans.context import Job
from berkas.sources import ocr, store


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    return Job(spark, root).blocks


def store_blocks(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Persist the blocks partitioned by document and read them back for reuse."""
    store.store_blocks(Job(spark, root).blocks, path)
    return spark.read.parquet(path)


def split_failed_jobs(spark: SparkSession, root: str) -> DataFrame:
    return ocr.failed_jobs(Job(spark, root).jobs)


def archive_blocks(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every document's ordered raw blocks as one JSON record, then summarise the
    archive as read back: blocks, distinct pages and result pages per document."""
    path = path or store.scratch_folder(spark, "block-archive")
    store.archive_blocks(Job(spark, root).blocks, path)
    back = spark.read.schema(ARCHIVE_SCHEMA).json(path)
    return back.select(
        "doc_key",
        F.size("blocks").cast("bigint").alias("n_blocks"),
        F.size(F.array_distinct(F.filter(F.transform("blocks", lambda b: b["Page"]), lambda p: p.isNotNull()))).cast("int").alias("n_pages"),
        F.size(F.array_distinct(F.transform("blocks", lambda b: b["ResponseNo"]))).cast("int").alias("n_responses"),
    )


ARCHIVE_SCHEMA = (
    "doc_key STRING, blocks ARRAY<STRUCT<Id: STRING, BlockType: STRING, Page: INT, Text: STRING, "
    "Confidence: DOUBLE, RowIndex: INT, ColumnIndex: INT, Geometry: STRUCT<BoundingBox: STRUCT<Top: DOUBLE>>, "
    "Query: STRUCT<Text: STRING>, Relationships: ARRAY<STRUCT<Type: STRING, Ids: ARRAY<STRING>>>, "
    "JobId: STRING, ResponseNo: INT>>"
)


def table_cells(spark: SparkSession, root: str) -> DataFrame:
    return B.table_cells(Job(spark, root).blocks).select(
        "doc_key", "table_id", "edge_pos", "cell_id", "page", "row_index", "col_index", "confidence"
    )


def cell_text(spark: SparkSession, root: str) -> DataFrame:
    return B.cell_text(Job(spark, root).blocks).select("doc_key", "cell_id", "page", "words_text", "any_text")


def query_answers(spark: SparkSession, root: str) -> DataFrame:
    return B.query_answers(Job(spark, root).blocks)


def number_tables(spark: SparkSession, root: str) -> DataFrame:
    return B.number_tables(Job(spark, root).blocks).select(
        "doc_key", "seq", "cell_id", "table_no", "row_index", "col_index"
    )


def reading_order(spark: SparkSession, root: str) -> DataFrame:
    return B.reading_order(Job(spark, root).blocks)


def next_line(spark: SparkSession, root: str) -> DataFrame:
    return B.next_line(Job(spark, root).blocks)


def normalize_cells(spark: SparkSession, root: str) -> DataFrame:
    blocks = Job(spark, root).blocks
    words = B.cell_children(blocks, ["WORD"], same_page=False).select(
        "doc_key", "cell_id", B.join_parts("parts").alias("words_text")
    )
    return B.normalize_cells(words)


def reflow_text(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return reflow.reflow_text(job.blocks, job.docs_with_blocks)


# DuckDB statements over the input tables (registered as views by name) that state the
# results of the jobs above independently; the tests compare both.

# Unicode whitespace as Python's str.strip() sees it, for DuckDB's RE2 patterns.
SQL_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def sql_strip(expr: str) -> str:
    """DuckDB expression removing leading and trailing Unicode whitespace of ``expr``."""
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


# The latest readable job of each document flattened to one row per block.
BLOCKS_SQL_CTE = """
pages AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id, response_no ORDER BY received_at) AS copy_no
        FROM ocr_responses
    ) WHERE copy_no = 1
),
latest AS (
    SELECT doc_key, job_id FROM (
        SELECT doc_key, job_id,
               row_number() OVER (PARTITION BY doc_key ORDER BY received_at DESC, job_id DESC) AS rn
        FROM ocr_responses
    ) WHERE rn = 1
),
good AS (
    SELECT p.* FROM pages p JOIN latest l USING (doc_key, job_id)
    WHERE p.job_status IN ('SUCCEEDED', 'PARTIAL_SUCCESS') AND p.blocks IS NOT NULL
),
offsets AS (
    SELECT *, coalesce(sum(len(blocks)) OVER (PARTITION BY doc_key ORDER BY response_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
    FROM good
),
flat AS (
    SELECT doc_key, job_id, response_no, base, unnest(blocks) AS b, generate_subscripts(blocks, 1) AS pos
    FROM offsets
),
blocks AS (
    SELECT doc_key, job_id, response_no, CAST(base + pos - 1 AS BIGINT) AS seq, b.Id AS block_id,
           b.BlockType AS block_type, b.Page AS page, b.Text AS text, b.Confidence AS confidence,
           b.RowIndex AS row_index, b.ColumnIndex AS col_index, b.Geometry.BoundingBox.Top AS top,
           b.Query.Text AS query_text, b.Relationships AS relationships
    FROM flat
),
edges AS (
    SELECT doc_key, block_id, block_type, page, seq, e.Type AS rel_type, e.Ids AS ids,
           generate_subscripts(relationships, 1) AS rel_pos
    FROM (SELECT *, unnest(relationships) AS e FROM blocks)
),
child_ids AS (
    SELECT doc_key, block_id, block_type, page, seq, rel_type, rel_pos, unnest(ids) AS child_id,
           generate_subscripts(ids, 1) AS id_pos
    FROM edges
),
edge_list AS (
    SELECT doc_key, block_id, block_type, page, seq, rel_type, child_id,
           CAST(row_number() OVER (PARTITION BY doc_key, block_id, rel_type ORDER BY rel_pos, id_pos) - 1 AS INT) AS edge_pos
    FROM child_ids
)
"""

READ_BLOCKS_SQL = f"""
WITH {BLOCKS_SQL_CTE}
SELECT doc_key, job_id, response_no, seq, block_id, block_type, page, text, confidence, row_index,
       col_index, top, query_text
FROM blocks
"""

FAILED_JOBS_SQL = """
WITH latest AS (
    SELECT doc_key, job_id FROM (
        SELECT doc_key, job_id,
               row_number() OVER (PARTITION BY doc_key ORDER BY received_at DESC, job_id DESC) AS rn
        FROM ocr_responses) WHERE rn = 1
),
jobs AS (
    SELECT r.doc_key, r.job_id,
           max_by(r.job_status, r.received_at) AS job_status,
           max_by(r.status_message, r.received_at) AS status_message,
           sum(coalesce(len(r.blocks), 0)) AS n_blocks
    FROM (SELECT DISTINCT doc_key, job_id, response_no, job_status, status_message, received_at, blocks
          FROM ocr_responses) r JOIN latest USING (doc_key, job_id)
    GROUP BY r.doc_key, r.job_id
)
SELECT doc_key, job_id, job_status,
       CASE WHEN job_status = 'FAILED' THEN 'Processing failed: ' || coalesce(status_message, '')
            WHEN job_status = 'IN_PROGRESS' THEN 'OCR job did not finish'
            ELSE 'No blocks returned' END AS reason
FROM jobs
WHERE job_status IN ('FAILED', 'IN_PROGRESS') OR n_blocks = 0
"""

TABLE_CELLS_SQL = f"""
WITH {BLOCKS_SQL_CTE},
real_pages AS (SELECT DISTINCT doc_key, page FROM blocks WHERE block_type = 'PAGE')
SELECT t.doc_key, t.block_id AS table_id, t.edge_pos, c.block_id AS cell_id, c.page, c.row_index,
       c.col_index, c.confidence
FROM edge_list t
JOIN real_pages rp ON rp.doc_key = t.doc_key AND rp.page = t.page
JOIN blocks c ON c.doc_key = t.doc_key AND c.block_id = t.child_id AND c.page = t.page AND c.block_type = 'CELL'
WHERE t.block_type = 'TABLE' AND t.rel_type = 'CHILD'
"""

CELL_TEXT_SQL = f"""
WITH {BLOCKS_SQL_CTE},
cells AS (SELECT doc_key, block_id AS cell_id, page FROM blocks WHERE block_type = 'CELL'),
links AS (SELECT * FROM edge_list WHERE block_type = 'CELL' AND rel_type = 'CHILD'),
words AS (
    SELECT l.doc_key, l.block_id AS cell_id,
           string_agg(w.text, ' ' ORDER BY l.edge_pos) FILTER (WHERE w.block_type = 'WORD') AS words_text,
           string_agg(w.text, ' ' ORDER BY l.edge_pos)
               FILTER (WHERE w.block_type IN ('WORD', 'LINE') AND w.page = l.page) AS any_text
    FROM links l JOIN blocks w ON w.doc_key = l.doc_key AND w.block_id = l.child_id
    GROUP BY l.doc_key, l.block_id
)
SELECT c.doc_key, c.cell_id, c.page, coalesce(w.words_text, '') AS words_text,
       {sql_strip("coalesce(w.any_text, '')")} AS any_text
FROM cells c LEFT JOIN words w USING (doc_key, cell_id)
"""

QUERY_ANSWERS_SQL = f"""
WITH {BLOCKS_SQL_CTE},
q AS (SELECT doc_key, block_id AS query_id, seq, page, query_text FROM blocks WHERE block_type = 'QUERY'),
links AS (SELECT * FROM edge_list WHERE block_type = 'QUERY' AND rel_type = 'ANSWER'),
found AS (
    SELECT l.doc_key, l.block_id AS query_id, count(*) AS n_ids,
           list(a.text ORDER BY l.edge_pos) FILTER (WHERE a.block_id IS NOT NULL) AS answers
    FROM links l LEFT JOIN blocks a ON a.doc_key = l.doc_key AND a.block_id = l.child_id
    GROUP BY 1, 2
)
SELECT q.doc_key, q.query_id, q.seq, q.page, q.query_text, coalesce(f.answers, []) AS answers,
       CAST(coalesce(f.n_ids, 0) AS INT) AS n_ids
FROM q LEFT JOIN found f USING (doc_key, query_id)
"""

NUMBER_TABLES_SQL = f"""
WITH {BLOCKS_SQL_CTE},
tc AS (
    SELECT *, sum(CASE WHEN block_type = 'TABLE' THEN 1 ELSE 0 END)
              OVER (PARTITION BY doc_key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS table_no
    FROM blocks WHERE block_type IN ('TABLE', 'CELL')
)
SELECT doc_key, seq, block_id AS cell_id, CAST(table_no AS INT) AS table_no, row_index, col_index
FROM tc WHERE block_type = 'CELL' AND table_no > 0
"""

READING_ORDER_SQL = f"""
WITH {BLOCKS_SQL_CTE},
real_pages AS (SELECT DISTINCT doc_key, page FROM blocks WHERE block_type = 'PAGE')
SELECT b.doc_key, b.seq, b.block_id, b.block_type, b.page, b.top,
       CAST(row_number() OVER (PARTITION BY b.doc_key ORDER BY b.page NULLS FIRST, b.top NULLS FIRST,
                               CASE WHEN b.block_type = 'TABLE' THEN 1 ELSE 0 END, b.seq) AS INT) AS rank
FROM blocks b JOIN real_pages USING (doc_key, page)
WHERE b.block_type IN ('LINE', 'TABLE')
"""

NEXT_LINE_SQL = f"""
WITH {BLOCKS_SQL_CTE},
lines AS (SELECT doc_key, seq, block_id, text FROM blocks WHERE block_type = 'LINE')
SELECT b.doc_key, b.seq, b.block_id, n.block_id AS next_line_id, n.text AS next_line_text
FROM blocks b
LEFT JOIN LATERAL (
    SELECT l.block_id, l.text FROM lines l WHERE l.doc_key = b.doc_key AND l.seq > b.seq
    ORDER BY l.seq LIMIT 1
) n ON true
"""

REFLOW_TEXT_SQL = f"""
WITH {BLOCKS_SQL_CTE},
lines AS (
    SELECT doc_key, seq, coalesce(text, '') AS text, top,
           lag(top) OVER (PARTITION BY doc_key ORDER BY seq) AS prev
    FROM blocks WHERE block_type = 'LINE'
),
numbered AS (
    SELECT *, sum(CASE WHEN prev IS NOT NULL AND prev <> 0 AND abs(top - prev) > 0.015 THEN 1 ELSE 0 END)
              OVER (PARTITION BY doc_key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS line_no
    FROM lines
),
visual AS (
    SELECT doc_key, line_no, {sql_strip("string_agg(text, ' ' ORDER BY seq)")} AS text
    FROM numbered GROUP BY 1, 2
),
docs AS (SELECT DISTINCT doc_key FROM blocks),
per_doc AS (SELECT doc_key, string_agg(text, chr(10) ORDER BY line_no) AS text, count(*) AS n FROM visual GROUP BY 1)
SELECT d.doc_key, coalesce(p.text, '') AS text, CAST(coalesce(p.n, 0) AS INT) AS n_lines
FROM docs d LEFT JOIN per_doc p USING (doc_key)
"""

NORMALIZE_CELLS_SQL = f"""
WITH t AS ({CELL_TEXT_SQL})
SELECT doc_key, cell_id,
       CASE WHEN words_text = '' THEN '' ELSE {sql_strip(f"regexp_replace(words_text, '{SQL_WS}+', ' ', 'g')")} END AS content,
       CAST(CASE WHEN words_text = '' THEN 0 ELSE 1 + length(words_text) - length(replace(words_text, chr(10), '')) END AS INT)
           AS line_count
FROM t
"""

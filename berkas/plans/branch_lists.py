"""Branch-list jobs: rebuild party branch tables, gate documents, report quality.

Every function takes ``(spark, root)`` where ``root`` is the folder holding the input
tables, and returns the lazily planned result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.functions.regions import tag_region
from berkas.operators import branches as BR
from berkas.operators import gazetteer as GZ
from berkas.operators import quality as Q
from berkas.plans.context import Job
from berkas.plans.corpus import FILTER_YEARS_SQL
from berkas.plans.ocr_blocks import BLOCKS_SQL_CTE, sql_strip
from berkas.sources import store


class BranchJob(Job):
    only_pending = False

    @classmethod
    def pending(cls, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None) -> "BranchJob":
        """A job that reads no document which earlier runs stored, flagged or queued."""
        job = cls(spark, root, overrides)
        job.only_pending = True
        return job

    @cached_property
    def docs(self) -> DataFrame:
        docs = self.with_blocks(self.branch_docs)
        if self.only_pending:
            docs = docs.join(self.skip_paths.withColumnRenamed("s3_path", "doc_key"), "doc_key", "left_anti")
        return docs

    @cached_property
    def doc_blocks(self) -> DataFrame:
        return self.materialize(self.blocks_of(self.docs))

    @cached_property
    def structure(self) -> DataFrame:
        # cells with their text feed the grid, the loose-line search and the confidence
        return self.materialize(BR.table_structure(self.doc_blocks))

    @cached_property
    def grid(self) -> DataFrame:
        return BR.branch_grid(self.structure)

    @cached_property
    def parsed(self) -> DataFrame:
        return BR.parse_branch_rows(self.grid)

    @cached_property
    def accepted(self) -> DataFrame:
        return BR.branch_rows(self.parsed)

    @cached_property
    def orphans(self) -> DataFrame:
        return BR.orphan_lines(self.doc_blocks, self.structure)

    @cached_property
    def review_full(self) -> DataFrame:
        candidates = BR.review_candidates(self.parsed, self.orphans)
        return BR.branch_review_rows(candidates, self.t.flagged_branches, keep_line_id=True)

    @cached_property
    def review(self) -> DataFrame:
        return self.review_full.select(*BR.REVIEW_COLUMNS)

    @cached_property
    def confidence(self) -> DataFrame:
        return Q.document_confidence(self.doc_blocks, self.docs, self.structure, self.review_full)

    @cached_property
    def skip_paths(self) -> DataFrame:
        t = self.t
        return (
            t.stored_branches.select("s3_path")
            .unionByName(t.flagged_branches.select("s3_path"))
            .unionByName(t.reprocessing_queue.select("s3_path"))
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        docs = self.branch_docs.join(
            self.t.ocr_responses.select("doc_key").distinct(), "doc_key", "left_semi"
        ).select("doc_key", "party_name")
        return Q.document_outcomes(docs, self.jobs, self.confidence, self.accepted, self.review, self.skip_paths)


def branch_grid(spark: SparkSession, root: str) -> DataFrame:
    return BranchJob(spark, root).grid


def drop_positional_header(spark: SparkSession, root: str) -> DataFrame:
    job = BranchJob(spark, root)
    return BR.positional_header(job.structure).select("doc_key", "table_order", "row_index", "hits", "dropped")


def parse_branch_rows(spark: SparkSession, root: str) -> DataFrame:
    return BranchJob(spark, root).parsed.select(
        "doc_key", "page", "table_order", "row_index", "bil", "leftover", "rujukan_ppm", "nama_cawangan",
        "alamat_cawangan", "state", "reasons", "accepted",
    )


def branch_rows(spark: SparkSession, root: str) -> DataFrame:
    return BranchJob(spark, root).accepted


def orphan_branch_lines(spark: SparkSession, root: str) -> DataFrame:
    return BranchJob(spark, root).orphans.select(
        "doc_key", "page", "top", "line_id", "line_text", "bil", "parsed_rujukan_ppm",
        "parsed_nama_cawangan", "parsed_alamat_cawangan", "state",
    )


def branch_review_rows(spark: SparkSession, root: str) -> DataFrame:
    return BranchJob(spark, root).review


def document_confidence(spark: SparkSession, root: str) -> DataFrame:
    return BranchJob(spark, root).confidence


def document_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return BranchJob(spark, root).outcomes


def party_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.party_summary(BranchJob(spark, root).outcomes)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.run_summary(BranchJob(spark, root).outcomes)


def party_branch_regions(spark: SparkSession, root: str) -> DataFrame:
    job = BranchJob(spark, root)
    return Q.party_branch_regions(job.accepted, job.review)


def drop_stored_rows(spark: SparkSession, root: str) -> DataFrame:
    job = BranchJob(spark, root)
    return BR.drop_stored_rows(job.parsed, job.t.stored_branches)


def drop_flagged_rows(spark: SparkSession, root: str) -> DataFrame:
    job = BranchJob(spark, root)
    return BR.drop_flagged_rows(job.parsed, job.orphans, job.t.flagged_branches)


def flag_documents(spark: SparkSession, root: str) -> DataFrame:
    job = BranchJob(spark, root)
    return Q.flag_documents(job.t.reprocessing_queue, job.outcomes)


def tag_region_of_stored(spark: SparkSession, root: str) -> DataFrame:
    """Region of every saved branch address."""
    stored = Job(spark, root).t.stored_branches
    return stored.select("id", tag_region("alamat_cawangan").alias("region"))


def suggest_branch_regions(spark: SparkSession, root: str, places_dir: str | None = None) -> DataFrame:
    """Regions for the branches in review whose address names none, from a table of the
    places in saved addresses, which is written to ``places_dir``."""
    places_dir = places_dir or store.scratch_folder(spark, "places")
    job = BranchJob(spark, root)
    GZ.place_table(job.t.stored_branches).write.parquet(places_dir)
    rows = job.review.filter("state IS NULL")
    return GZ.suggest_regions(job.materialize(rows), spark.read.parquet(places_dir))


def processing_state(spark: SparkSession, root: str) -> DataFrame:
    """Earlier branch-list state as complete and skip sets."""
    t = Job(spark, root).t
    parts = [
        t.stored_branches.select("s3_path", F.lit("stored").alias("_src")),
        t.flagged_branches.select("s3_path", F.lit("review").alias("_src")),
        t.reprocessing_queue.select("s3_path", F.lit("failed").alias("_src")),
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("s3_path").isNotNull())
    agg = allp.groupBy("s3_path").agg(
        *[F.max((F.col("_src") == s).cast("int")).cast("boolean").alias(f"in_{s}") for s in ["stored", "review", "failed"]]
    )
    return agg.withColumn("complete", F.col("in_stored") & ~F.col("in_review"))


def branch_lists(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole branch-list run: save branches, review rows and failed documents in the
    three state tables below ``out_dir``, and report the run."""
    from berkas.plans.runs import run_branch_lists

    return run_branch_lists(spark, root, out_dir or store.scratch_folder(spark, "branch-lists"))


def branch_list_state(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Run the branch-list job on the state below ``state_dir`` and report the state by document."""
    from berkas.plans.runs import BRANCH_TABLES, open_state, run_branch_lists

    state_dir = state_dir or store.scratch_folder(spark, "branch-lists")

    def state() -> DataFrame:
        saved = open_state(spark, root, state_dir)
        tables = [saved.read(name).select("s3_path", F.lit(name).alias("name")) for name in BRANCH_TABLES]
        return tables[0].unionByName(tables[1]).unionByName(tables[2])

    before = state().select("s3_path", F.lit(False).alias("is_new")).distinct()
    run_branch_lists(spark, root, state_dir)
    after = state().groupBy("s3_path").agg(
        F.count_if(F.col("name") == "stored_branches").alias("n_stored"),
        F.count_if(F.col("name") == "flagged_branches").alias("n_flagged"),
        F.bool_or(F.col("name") == "reprocessing_queue").alias("queued"),
    )
    after = after.withColumn("complete", (F.col("n_stored") > 0) & (F.col("n_flagged") == 0))
    return after.join(before, "s3_path", "left").withColumn("is_new", F.coalesce("is_new", F.lit(True)))


# DuckDB statements over the input tables (registered as views by name) that state the
# results of the jobs above independently; the tests compare both.

def _region_case(col: str) -> str:
    from berkas import presets

    arms = " ".join(
        f"WHEN regexp_matches(lower({col}), '\\b{r.lower()}\\b') THEN '{r}'" for r in presets.REGIONS
    )
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN NULL {arms} END"


BRANCH_GRID_SQL = f"""
WITH {BLOCKS_SQL_CTE},
routes AS ({FILTER_YEARS_SQL}),
docs AS (SELECT DISTINCT doc_key FROM routes WHERE doc_key IN (SELECT doc_key FROM blocks)),
real_pages AS (SELECT DISTINCT doc_key, page FROM blocks WHERE block_type = 'PAGE'),
b AS (SELECT bl.* FROM blocks bl JOIN docs USING (doc_key) JOIN real_pages USING (doc_key, page)),
e AS (SELECT el.* FROM edge_list el JOIN docs USING (doc_key) JOIN real_pages USING (doc_key, page)),
tables AS (
    SELECT doc_key, block_id AS table_id,
           row_number() OVER (PARTITION BY doc_key ORDER BY page, top NULLS FIRST, seq) AS table_order
    FROM b WHERE block_type = 'TABLE'
),
cells AS (
    SELECT t.doc_key, t.block_id AS table_id, t.edge_pos, c.block_id AS cell_id, c.page, c.row_index, c.col_index
    FROM e t JOIN b c ON c.doc_key = t.doc_key AND c.block_id = t.child_id AND c.page = t.page AND c.block_type = 'CELL'
    WHERE t.block_type = 'TABLE' AND t.rel_type = 'CHILD'
),
texts AS (
    SELECT l.doc_key, l.block_id AS cell_id,
           {sql_strip("string_agg(w.text, ' ' ORDER BY l.edge_pos)")} AS text
    FROM e l JOIN b w ON w.doc_key = l.doc_key AND w.block_id = l.child_id AND w.page = l.page
                      AND w.block_type IN ('WORD', 'LINE')
    WHERE l.block_type = 'CELL' AND l.rel_type = 'CHILD'
    GROUP BY 1, 2
),
ct AS (
    SELECT c.*, coalesce(x.text, '') AS text, t.table_order
    FROM cells c JOIN tables t USING (doc_key, table_id) LEFT JOIN texts x USING (doc_key, cell_id)
),
rows AS (
    SELECT doc_key, table_id, table_order, row_index, min(page) AS page,
           max(CASE WHEN col_index = 1 THEN 1 ELSE 0 END) AS has1,
           coalesce(max_by(text, edge_pos) FILTER (WHERE col_index = 1), '') AS c1,
           coalesce(max_by(text, edge_pos) FILTER (WHERE col_index = 2), '') AS c2,
           coalesce(max_by(text, edge_pos) FILTER (WHERE col_index = 3), '') AS c3,
           coalesce(max_by(text, edge_pos) FILTER (WHERE col_index = 4), '') AS c4
    FROM ct GROUP BY 1, 2, 3, 4
),
flagged AS (
    SELECT *, row_index = min(row_index) OVER (PARTITION BY doc_key, table_id) AS lowest,
           (CASE WHEN contains(lower({sql_strip('c1')}), 'bil.') THEN 1 ELSE 0 END
            + CASE WHEN contains(lower({sql_strip('c2')}), 'rujukan ppm') THEN 1 ELSE 0 END
            + CASE WHEN contains(lower({sql_strip('c3')}), 'nama cawangan') THEN 1 ELSE 0 END
            + CASE WHEN contains(lower({sql_strip('c4')}), 'alamat cawangan') THEN 1 ELSE 0 END) AS hits
    FROM rows
)
SELECT doc_key, page, CAST(table_order AS INT) AS table_order, row_index,
       c1 AS raw_column_1_text, c2 AS raw_column_2_text, c3 AS raw_column_3_text, c4 AS raw_column_4_text
FROM flagged
WHERE has1 = 1 AND NOT (lowest AND hits >= 3)
"""

PARSE_BRANCH_ROWS_SQL = f"""
WITH grid AS ({BRANCH_GRID_SQL}),
s AS (
    SELECT *, {sql_strip('raw_column_1_text')} AS c1s FROM grid
),
m AS (
    SELECT *, regexp_extract(c1s, '(?i)^\\s*(?:bil|no)?\\s*\\.?\\s*(\\d+)\\.?\\s*(.*)?$', 1) AS bil,
           {sql_strip("regexp_extract(c1s, '(?i)^\\s*(?:bil|no)?\\s*\\.?\\s*(\\d+)\\.?\\s*(.*)?$', 2)")} AS leftover
    FROM s WHERE regexp_matches(c1s, '(?i)^\\s*(?:bil|no)?\\s*\\.?\\s*(\\d+)\\.?\\s*(.*)?$')
),
r AS (
    SELECT *, {sql_strip("regexp_extract(CASE WHEN " + sql_strip('raw_column_2_text') + " <> '' THEN " + sql_strip('raw_column_2_text') + " ELSE leftover END, '(?i)(PPM/[A-Z0-9\\s\\-\\./]+(?:[\\s-]*\\d+)?)', 1)")} AS rujukan_ppm,
           {sql_strip('raw_column_3_text')} AS n0, {sql_strip('raw_column_4_text')} AS a0
    FROM m
),
cut AS (
    SELECT *, {sql_strip("CASE WHEN rujukan_ppm = '' THEN leftover ELSE replace(leftover, rujukan_ppm, '') END")} AS rest
    FROM r
),
p AS (
    SELECT *,
           CASE WHEN n0 = '' AND a0 = '' AND leftover <> '' THEN
                CASE WHEN regexp_matches(rest, '(?s)^(.*?)\\s+(?:-\\s*)?(.*)$')
                     THEN {sql_strip("regexp_extract(rest, '(?s)^(.*?)\\s+(?:-\\s*)?(.*)$', 1)")} ELSE rest END
                ELSE n0 END AS nama_cawangan,
           CASE WHEN n0 = '' AND a0 = '' AND leftover <> '' THEN
                CASE WHEN regexp_matches(rest, '(?s)^(.*?)\\s+(?:-\\s*)?(.*)$')
                     THEN {sql_strip("regexp_extract(rest, '(?s)^(.*?)\\s+(?:-\\s*)?(.*)$', 2)")} ELSE '' END
                ELSE a0 END AS alamat_cawangan
    FROM cut
),
st AS (SELECT *, {_region_case('alamat_cawangan')} AS state FROM p)
SELECT doc_key, page, table_order, row_index, bil, leftover, rujukan_ppm, nama_cawangan, alamat_cawangan, state,
       list_filter([CASE WHEN state IS NULL THEN 'Failed to determine state from address' END,
                    CASE WHEN rujukan_ppm = '' THEN 'Failed to extract rujukan_ppm' END,
                    CASE WHEN nama_cawangan = '' THEN 'Failed to extract nama_cawangan' END,
                    CASE WHEN alamat_cawangan = '' THEN 'Failed to extract alamat_cawangan' END], lambda x: x IS NOT NULL) AS reasons,
       state IS NOT NULL AND rujukan_ppm <> '' AND nama_cawangan <> '' AND alamat_cawangan <> '' AS accepted
FROM st
"""

BRANCH_ROWS_SQL = f"""
SELECT doc_key, page, table_order, row_index, bil, rujukan_ppm, nama_cawangan, alamat_cawangan, state
FROM ({PARSE_BRANCH_ROWS_SQL}) WHERE accepted
"""

TAG_REGION_SQL = f"""
SELECT id, {_region_case('alamat_cawangan')} AS region FROM stored_branches
"""

PROCESSING_STATE_SQL = """
WITH s AS (SELECT DISTINCT s3_path FROM stored_branches),
r AS (SELECT DISTINCT s3_path FROM flagged_branches),
f AS (SELECT DISTINCT s3_path FROM reprocessing_queue),
u AS (SELECT s3_path FROM s UNION SELECT s3_path FROM r UNION SELECT s3_path FROM f)
SELECT u.s3_path, u.s3_path IN (SELECT s3_path FROM s) AS in_stored, u.s3_path IN (SELECT s3_path FROM r) AS in_review,
       u.s3_path IN (SELECT s3_path FROM f) AS in_failed,
       u.s3_path IN (SELECT s3_path FROM s) AND u.s3_path NOT IN (SELECT s3_path FROM r) AS complete
FROM u
"""

DROP_POSITIONAL_HEADER_SQL = BRANCH_GRID_SQL.rsplit("SELECT doc_key, page, CAST(table_order AS INT)", 1)[0] + """
SELECT doc_key, CAST(table_order AS INT) AS table_order, row_index, CAST(hits AS INT) AS hits, hits >= 3 AS dropped
FROM flagged WHERE lowest
"""

DROP_STORED_ROWS_SQL = f"""
SELECT doc_key, table_order, row_index, bil, accepted
FROM ({PARSE_BRANCH_ROWS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM stored_branches s WHERE s.s3_path = p.doc_key AND s.bil = p.bil)
"""


def branch_region_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per party, region and branch-list year, from the stored branch table: branches
    kept, new and gone since the party's previous branch-list year."""
    return Q.branch_region_changes(Job(spark, root).t.stored_branches)


BRANCH_REGION_CHANGES_SQL = """
WITH m AS (
    SELECT DISTINCT split_part(s3_path, '/', 1) AS party_name, state AS region,
           TRY_CAST(split_part(s3_path, '/', 4) AS INT) AS year,
           upper(regexp_replace(rujukan_ppm, '^\\s+|\\s+$', '', 'g')) AS reference
    FROM stored_branches
    WHERE regexp_full_match(split_part(s3_path, '/', 4), '[0-9]+')
      AND coalesce(regexp_replace(rujukan_ppm, '^\\s+|\\s+$', '', 'g'), '') <> ''
),
years AS (
    SELECT party_name, year, lag(year) OVER (PARTITION BY party_name ORDER BY year) AS previous_year
    FROM (SELECT DISTINCT party_name, year FROM m)
),
keys AS (
    SELECT party_name, region, year FROM m
    UNION
    SELECT m.party_name, m.region, y.year FROM m JOIN years y ON y.party_name = m.party_name AND y.previous_year = m.year
),
c AS (
    SELECT k.party_name, k.region, k.year,
           (SELECT count(*) FROM m WHERE m.party_name = k.party_name AND m.region IS NOT DISTINCT FROM k.region AND m.year = k.year) AS n_branches,
           (SELECT count(*) FROM m JOIN years y ON y.party_name = m.party_name AND y.previous_year = m.year
            WHERE m.party_name = k.party_name AND m.region IS NOT DISTINCT FROM k.region AND y.year = k.year
              AND m.reference IN (SELECT reference FROM m m2 WHERE m2.party_name = k.party_name
                                  AND m2.region IS NOT DISTINCT FROM k.region AND m2.year = k.year)) AS n_kept,
           (SELECT count(*) FROM m JOIN years y ON y.party_name = m.party_name AND y.previous_year = m.year
            WHERE m.party_name = k.party_name AND m.region IS NOT DISTINCT FROM k.region AND y.year = k.year) AS n_before
    FROM keys k
)
SELECT c.party_name, c.region, c.year, y.previous_year, n_branches, n_kept, n_branches - n_kept AS n_new,
       n_before - n_kept AS n_gone
FROM c JOIN years y ON y.party_name = c.party_name AND y.year = c.year
"""

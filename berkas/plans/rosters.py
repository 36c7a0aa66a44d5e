"""Committee roster jobs: member rows, review rows, header maps and the cell audit."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas import presets, schemas
from berkas.operators import headers as H
from berkas.operators import rosters as R
from berkas.plans.context import Job
from berkas.plans.corpus import ROUTE_DOCUMENTS_SQL
from berkas.plans.ocr_blocks import BLOCKS_SQL_CTE, SQL_WS, sql_strip
from berkas.sources import ocr, store
from berkas.sources.state import Change, State


class RosterJob(Job):
    only_pending = False

    @classmethod
    def pending(cls, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None) -> "RosterJob":
        """A job that reads no document which the ledger marks as processed."""
        job = cls(spark, root, overrides)
        job.only_pending = True
        return job

    @cached_property
    def docs(self) -> DataFrame:
        """Roster documents with blocks, their party id (or -1) and year folder."""
        docs = self.with_blocks(self.roster_docs)
        if self.only_pending:
            docs = self.unprocessed(docs)
        return self.with_party_id(docs, default=presets.ROSTER_MISSING_PARTY_ID)

    @cached_property
    def doc_blocks(self) -> DataFrame:
        return self.materialize(self.blocks_of(self.docs))

    @cached_property
    def cells(self) -> DataFrame:
        return R.roster_cells(self.doc_blocks)

    @cached_property
    def header_fields(self) -> DataFrame:
        # distinct headers are written once, so matching runs per header, not per cell
        heads = H.distinct_headers(self.cells.filter((F.col("table_no") == 1) & (F.col("row_index") == 1)))
        # the header map is small and read by several branches of a plan: match once
        return self.materialize(H.match_headers_fuzzy(self.materialize(heads), self.t.header_aliases))

    @cached_property
    def mapped(self) -> DataFrame:
        return R.mapped_cells(self.cells, self.header_fields.select("header", "field"))

    @cached_property
    def rows(self) -> DataFrame:
        return R.roster_rows(self.mapped)

    def members(self) -> DataFrame:
        accepted = R.accepted_members(self.rows)
        return accepted.join(self.docs.select("doc_key", "year_directory", "party_name", "party_id"), "doc_key", "inner").select(
            "doc_key", "table_no", "row_index", *presets.ROSTER_FIELDS,
            F.col("year_directory").alias("tahun"), "confidence_score", "party_name", "party_id",
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        return R.cleaned_cells(self.cells)

    @cached_property
    def token_sort_fields(self) -> DataFrame:
        heads = H.distinct_headers(self.cleaned.filter(F.col("row_index") == 1), "cleaned")
        return self.materialize(H.match_headers_token_sort(self.materialize(heads), self.t.header_aliases))

    @cached_property
    def triaged(self) -> DataFrame:
        return R.triage_cells(self.cleaned, self.token_sort_fields.select("header", "field"))

    @cached_property
    def party_lines(self) -> DataFrame:
        return R.first_keyword_line(self.doc_blocks, self.docs)

    @cached_property
    def audit_members(self) -> DataFrame:
        docs = self.docs.select("doc_key", "year_directory").join(self.party_lines, "doc_key", "left")
        return R.audit_members(self.triaged, docs)


def roster_cells(spark: SparkSession, root: str) -> DataFrame:
    return RosterJob(spark, root).cells


def match_headers(spark: SparkSession, root: str) -> DataFrame:
    return RosterJob(spark, root).header_fields


def match_headers_token_sort(spark: SparkSession, root: str) -> DataFrame:
    job = RosterJob(spark, root)
    heads = H.distinct_headers(job.cells.filter(F.col("row_index") == 1))
    return H.match_headers_token_sort(job.materialize(heads), job.t.header_aliases)


def committee_rosters(spark: SparkSession, root: str) -> DataFrame:
    return RosterJob.pending(spark, root).members()


def roster_rejects(spark: SparkSession, root: str) -> DataFrame:
    return R.roster_rejects(RosterJob(spark, root).rows)


def pivot_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.pivot_rows(RosterJob(spark, root).mapped)


def row_confidence(spark: SparkSession, root: str) -> DataFrame:
    return R.row_confidence(RosterJob(spark, root).mapped)


def drop_repeated_headers(spark: SparkSession, root: str) -> DataFrame:
    return R.repeated_headers(RosterJob(spark, root).rows)


def first_keyword_line(spark: SparkSession, root: str) -> DataFrame:
    return RosterJob(spark, root).party_lines


def strip_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    return RosterJob(spark, root).cleaned.select("doc_key", "seq", "cleaned", "n_lines")


def triage_cells(spark: SparkSession, root: str) -> DataFrame:
    return RosterJob(spark, root).triaged.drop("seq")


def roster_cell_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per document: cells audited, accepted and rejected by reason, and members found."""
    job = RosterJob(spark, root)
    t = job.triaged
    per_doc = t.groupBy("doc_key").agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        F.count_if(F.col("reason") == "Column not in standard columns").alias("n_unmapped"),
        F.count_if(F.col("reason") == "Low confidence score").alias("n_low_confidence"),
        F.count_if(F.col("reason") == "Empty or invalid content").alias("n_empty"),
    )
    members = job.audit_members.groupBy("doc_key").agg(F.count("*").alias("n_members"))
    return job.docs.select("doc_key").join(per_doc, "doc_key", "left").join(members, "doc_key", "left").select(
        "doc_key", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                     ["n_cells", "n_accepted", "n_unmapped", "n_low_confidence", "n_empty", "n_members"]],
    )


def upsert_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of the cell audit merged into an empty member table, later rows winning."""
    job = RosterJob(spark, root)
    incoming = job.audit_members
    current = spark.createDataFrame([], schemas.struct_of(schemas.MEMBERS))
    return R.upsert_members(current, incoming)


def member_register(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Save the audited cells and merge the members they hold into the stored register.

    Below ``state_dir``, accepted and rejected cells have tables of their own, which are
    saved together with the register; running again over the same documents adds nothing.
    Returns the register.
    """
    state_dir = state_dir or store.scratch_folder(spark, "member-register")
    job = RosterJob(spark, root)
    cells = job.materialize(job.triaged)
    state, read = State(spark, state_dir), job.materialize(job.docs.select("doc_key").distinct())
    audited = store.with_audit(cells, ["doc_key", "seq"])
    received = job.t.ocr_responses.groupBy("doc_key").agg(F.max("received_at").alias("received_at"))
    docs = job.docs.select("doc_key", "year_directory").join(job.party_lines, "doc_key").join(received, "doc_key")
    entries = R.register_entries(cells, docs)
    stored = state.read("member_register") if state.has("member_register") else entries.limit(0)
    register = job.materialize(R.merge_register(stored, entries))
    state.save({
        "results/accepted_cells": Change(audited.filter("reason IS NULL").drop("reason"), read),
        "results/rejected_cells": Change(audited.filter("reason IS NOT NULL"), read),
        "member_register": Change(register),
    })
    return register.select(*R.MEMBER_KEY, *[F.col(c)["value"].alias(c) for c in R.REGISTER_COLUMNS])


def page_progress(spark: SparkSession, root: str) -> DataFrame:
    job = RosterJob(spark, root)
    pages = ocr.job_pages(job.t.ocr_responses).join(job.docs.select("doc_key"), "doc_key", "left_semi")
    return R.page_progress(pages, job.t.processed_files)


def approx_distinct_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct identity numbers per party: a sketch for large parties, exact for small ones."""
    rows = RosterJob.pending(spark, root).members()
    ids = rows.filter(F.col("no_kp").rlike("[0-9]")).select(
        "party_name", F.regexp_replace("no_kp", "[^0-9]", "").alias("identity")
    )
    return R.approx_distinct(ids, "party_name", "identity").select("party_name", "approx_members", "n_rows")


# DuckDB statements over the input tables (registered as views by name) that state the
# results of the jobs above independently; the tests compare both.

ROSTER_CELLS_SQL = f"""
WITH {BLOCKS_SQL_CTE},
docs AS (SELECT doc_key FROM ({ROUTE_DOCUMENTS_SQL}) WHERE family = 'ajk'),
b AS (SELECT * FROM blocks WHERE doc_key IN (SELECT doc_key FROM docs)),
tc AS (
    SELECT *, sum(CASE WHEN block_type = 'TABLE' THEN 1 ELSE 0 END)
              OVER (PARTITION BY doc_key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS table_no
    FROM b WHERE block_type IN ('TABLE', 'CELL')
),
words AS (
    SELECT l.doc_key, l.block_id AS cell_id, string_agg(w.text, ' ' ORDER BY l.edge_pos) AS raw
    FROM edge_list l JOIN b w ON w.doc_key = l.doc_key AND w.block_id = l.child_id AND w.block_type = 'WORD'
    WHERE l.block_type = 'CELL' AND l.rel_type = 'CHILD'
    GROUP BY 1, 2
),
c AS (
    SELECT tc.doc_key, tc.seq, tc.page, CAST(tc.table_no AS INT) AS table_no, tc.row_index, tc.col_index,
           coalesce(w.raw, '') AS raw, tc.confidence
    FROM tc LEFT JOIN words w ON w.doc_key = tc.doc_key AND w.cell_id = tc.block_id
    WHERE tc.block_type = 'CELL' AND tc.table_no > 0
)
SELECT doc_key, seq, page, table_no, row_index, col_index, raw,
       {sql_strip(f"regexp_replace(raw, '{SQL_WS}+', ' ', 'g')")} AS content,
       CAST(CASE WHEN raw = '' THEN 0 ELSE 1 + length(raw) - length(replace(raw, chr(10), '')) END AS INT) AS line_count,
       confidence
FROM c
"""

PAGE_PROGRESS_SQL = f"""
WITH {BLOCKS_SQL_CTE},
docs AS (SELECT doc_key FROM ({ROUTE_DOCUMENTS_SQL}) WHERE family = 'ajk' AND doc_key IN (SELECT doc_key FROM blocks)),
p AS (SELECT doc_key, list_sort(list(DISTINCT response_no)) AS pages FROM good WHERE doc_key IN (SELECT doc_key FROM docs) GROUP BY 1),
l AS (SELECT s3_path AS doc_key, max(last_processed_page) AS last FROM processed_files GROUP BY 1),
x AS (SELECT p.doc_key, p.pages, CAST(coalesce(l.last, 0) AS INT) AS last_done FROM p LEFT JOIN l USING (doc_key))
SELECT doc_key, CAST(len(pages) AS INT) AS total_pages, last_done,
       CAST(len(pages) - len(list_filter(pages, lambda q: q > last_done)) AS INT) AS done_pages,
       list_filter(pages, lambda q: q > last_done) AS remaining,
       len(list_filter(pages, lambda q: q > last_done)) = 0 AS finished
FROM x
"""

_BOILERPLATE = ", ".join(f"'{w}'" for w in presets.BOILERPLATE_WORDS)

STRIP_BOILERPLATE_SQL = f"""
WITH cells AS ({ROSTER_CELLS_SQL}),
lines AS (
    SELECT doc_key, seq, list_transform(string_split(raw, chr(10)), lambda x: {sql_strip('x')}) AS ls FROM cells
),
kept AS (
    SELECT doc_key, seq,
           list_filter(
               list_transform(
                   list_filter(ls, lambda x: x <> '' AND NOT list_bool_or(list_transform([{_BOILERPLATE}], lambda w: contains(lower(x), w)))),
                   lambda x: regexp_replace(x, '{SQL_WS}+', ' ', 'g')),
               lambda x: length(x) <= {presets.MAX_LINE_LENGTH}) AS ks
    FROM lines
)
SELECT doc_key, seq, array_to_string(ks, chr(10)) AS cleaned, CAST(len(ks) AS INT) AS n_lines FROM kept
"""

FIRST_KEYWORD_LINE_SQL = f"""
WITH {BLOCKS_SQL_CTE},
docs AS (SELECT DISTINCT doc_key FROM ({ROUTE_DOCUMENTS_SQL}) WHERE family = 'ajk' AND doc_key IN (SELECT doc_key FROM blocks)),
hits AS (
    SELECT doc_key, min_by(lower(text), seq) AS party_line FROM blocks
    WHERE block_type = 'LINE' AND confidence >= 90 AND (contains(lower(text), 'parti') OR contains(lower(text), 'party'))
    GROUP BY 1
)
SELECT d.doc_key, h.party_line FROM docs d LEFT JOIN hits h USING (doc_key)
"""


def committee_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each party's committee changes from one roster year to its previous one."""
    return R.committee_changes(RosterJob(spark, root).members())

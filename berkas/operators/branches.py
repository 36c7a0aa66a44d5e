"""Branch lists: four-column tables of a party's branches, rebuilt from OCR blocks.

Flow: tables and cells on pages that have a PAGE block -> positional grid (header row
dropped by label positions) -> serial, registry reference, name, address and region
parsed with column expressions -> accepted rows or review candidates. Loose OCR lines
that look like records are recovered as review candidates too.

Every step is keyed by ``doc_key``: windows and aggregations partition by it, so the
block layout produced once by the reader is reused throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berkas import presets
from berkas.functions import text as tx
from berkas.functions.regions import tag_region
from berkas.operators import blocks as B

# (?d): only '\n' ends a line for '.', '^' and '$', as in Python's re
SERIAL = "(?iUd)" + tx.java_pattern(presets.SERIAL_PATTERN)
REFERENCE = "(?iUd)" + tx.java_pattern(presets.REFERENCE_PATTERN)
ORPHAN = "(?iUd)" + tx.java_pattern(presets.ORPHAN_LINE_PATTERN)
NAME_ADDRESS = r"(?sUd)^(.*?)" + tx.java_pattern(presets.NAME_ADDRESS_CUT) + r"(.*)$"

RAW_COLUMNS = [f"raw_column_{i}_text" for i in range(1, 5)]
FIELDS = ["rujukan_ppm", "nama_cawangan", "alamat_cawangan"]


def table_structure(blocks: DataFrame) -> DataFrame:
    """Cells of every table on a real page with their branch-rule text.

    One row per (table, cell edge): ``doc_key, table_id, table_order, page, edge_pos,
    cell_id, row_index, col_index, text, parts`` where ``parts`` are the WORD or LINE
    blocks the text came from.
    """
    structural = blocks.filter(F.col("block_type").isin("PAGE", "TABLE", "CELL", "WORD", "LINE"))
    real = B.on_real_pages(structural)
    tables = real.filter(F.col("block_type") == "TABLE")
    order = Window.partitionBy("doc_key").orderBy(F.col("page"), F.col("top").asc_nulls_first(), F.col("seq"))
    table_meta = tables.select(
        "doc_key", F.col("block_id").alias("table_id"),
        F.row_number().over(order).cast("int").alias("table_order"),
    )
    links = B.table_cells(real).select("doc_key", "table_id", "edge_pos", "cell_id", "page", "row_index", "col_index")
    texts = B.cell_children(real, ["WORD", "LINE"], same_page=True).select(
        "doc_key", "cell_id", "parts", tx.strip(B.join_parts("parts")).alias("text")
    )
    return (
        links.join(table_meta, ["doc_key", "table_id"], "inner")
        .join(texts, ["doc_key", "cell_id"], "left")
        .withColumn("text", F.coalesce("text", F.lit("")))
    )


def _row_cells(structure: DataFrame) -> DataFrame:
    """Positional rows: the text at columns 1 to 4 (later cell edge wins a shared slot)."""
    cols = []
    for i in range(1, 5):
        slot = F.when(F.col("col_index") == i, F.struct("edge_pos", "text"))
        cols.append(F.max(slot)["text"].alias(RAW_COLUMNS[i - 1]))
    return structure.groupBy("doc_key", "table_id", "table_order", "row_index").agg(
        F.min("page").alias("page"),
        F.max((F.col("col_index") == 1).cast("int")).alias("_has_col1"),
        *cols,
    )


def header_hits(rows: DataFrame) -> F.Column:
    hits = None
    for i, label in enumerate(presets.BRANCH_HEADER_LABELS, start=1):
        cell = F.lower(tx.strip(F.coalesce(F.col(RAW_COLUMNS[i - 1]), F.lit(""))))
        hit = cell.contains(label).cast("int")
        hits = hit if hits is None else hits + hit
    return hits


def positional_header(structure: DataFrame) -> DataFrame:
    """Per table: its lowest row, how many header labels sit in their column, dropped?"""
    rows = _row_cells(structure)
    lowest = Window.partitionBy("doc_key", "table_id")
    first = rows.withColumn("_min_row", F.min("row_index").over(lowest)).filter(
        F.col("row_index") == F.col("_min_row")
    )
    return first.select(
        "doc_key", "table_id", "table_order", "row_index",
        header_hits(first).cast("int").alias("hits"),
        (header_hits(first) >= presets.BRANCH_HEADER_MIN_HITS).alias("dropped"),
    )


def branch_grid(structure: DataFrame) -> DataFrame:
    """Positional rows of branch tables, without header rows and rows lacking column 1."""
    rows = _row_cells(structure)
    lowest = Window.partitionBy("doc_key", "table_id")
    rows = rows.withColumn("_min_row", F.min("row_index").over(lowest))
    is_header = (F.col("row_index") == F.col("_min_row")) & (header_hits(rows) >= presets.BRANCH_HEADER_MIN_HITS)
    kept = rows.filter(~is_header & (F.col("_has_col1") == 1))
    return kept.select(
        "doc_key", "page", "table_order", "row_index",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS],
    )


def review_reasons(state, ruj, nama, alamat) -> F.Column:
    return F.array_compact(
        F.array(
            F.when(tx.col(state).isNull(), F.lit(presets.REASON_STATE)),
            *[
                F.when(tx.col(c) == "", F.lit(presets.REASON_MISSING + name))
                for c, name in zip([ruj, nama, alamat], FIELDS)
            ],
        )
    )


def parse_branch_rows(grid: DataFrame) -> DataFrame:
    """Serial, leftover, reference, name, address, region and review reasons per grid row."""
    c1 = tx.strip("raw_column_1_text")
    parsed = grid.withColumn("_c1", c1).filter(F.col("_c1").rlike(SERIAL))
    parsed = parsed.withColumns({
        "bil": F.regexp_extract("_c1", SERIAL, 1),
        "leftover": tx.strip(F.regexp_extract("_c1", SERIAL, 2)),
    })
    col2 = tx.strip("raw_column_2_text")
    source = F.when(col2 != "", col2).otherwise(F.col("leftover"))
    parsed = parsed.withColumn("rujukan_ppm", tx.strip(F.regexp_extract(source, REFERENCE, 1)))
    nama0, alamat0 = tx.strip("raw_column_3_text"), tx.strip("raw_column_4_text")
    repair = (nama0 == "") & (alamat0 == "") & (F.col("leftover") != "")
    rest = tx.strip(F.replace(F.col("leftover"), F.col("rujukan_ppm"), F.lit("")))
    has_cut = rest.rlike(NAME_ADDRESS)
    piece1 = F.when(has_cut, tx.strip(F.regexp_extract(rest, NAME_ADDRESS, 1))).otherwise(rest)
    piece2 = F.when(has_cut, tx.strip(F.regexp_extract(rest, NAME_ADDRESS, 2))).otherwise(F.lit(""))
    parsed = parsed.withColumns({
        "nama_cawangan": F.when(repair, piece1).otherwise(nama0),
        "alamat_cawangan": F.when(repair, piece2).otherwise(alamat0),
    })
    parsed = parsed.withColumn("state", tag_region("alamat_cawangan"))
    parsed = parsed.withColumn(
        "reasons", review_reasons("state", "rujukan_ppm", "nama_cawangan", "alamat_cawangan")
    )
    return parsed.select(
        "doc_key", "page", "table_order", "row_index", *RAW_COLUMNS, "bil", "leftover", "rujukan_ppm",
        "nama_cawangan", "alamat_cawangan", "state", "reasons",
        (F.size("reasons") == 0).alias("accepted"),
    )


def branch_rows(parsed: DataFrame) -> DataFrame:
    """Accepted rows; repeated serials within a document are all kept."""
    return parsed.filter("accepted").select(
        "doc_key", "page", "table_order", "row_index", "bil", "rujukan_ppm", "nama_cawangan",
        "alamat_cawangan", "state",
    )


def table_text_ids(structure: DataFrame) -> DataFrame:
    """Ids of the WORD and LINE blocks whose text fed a table cell."""
    return structure.select("doc_key", F.explode("parts").alias("p")).select(
        "doc_key", F.col("p.block_id").alias("block_id")
    )


def orphan_lines(blocks: DataFrame, structure: DataFrame) -> DataFrame:
    """Loose LINEs (no table cell lists the line itself) that read like a branch record."""
    lines = B.on_real_pages(blocks.filter(F.col("block_type").isin("PAGE", "LINE"))).filter(
        F.col("block_type") == "LINE"
    )
    used = table_text_ids(structure).withColumnRenamed("block_id", "_used").distinct()
    loose = lines.join(
        used, (lines.doc_key == used.doc_key) & (lines.block_id == used._used), "left_anti"
    )
    text = tx.strip(F.coalesce("text", F.lit("")))
    loose = loose.withColumn("line_text", text).filter(F.col("line_text").rlike(ORPHAN))

    def g(i):
        return tx.strip(F.regexp_extract("line_text", ORPHAN, i))

    out = loose.select(
        "doc_key", "page", "top", "seq", F.col("block_id").alias("line_id"), "line_text",
        F.regexp_extract("line_text", ORPHAN, 1).alias("bil"),
        g(2).alias("parsed_rujukan_ppm"), g(3).alias("parsed_nama_cawangan"),
        g(4).alias("parsed_alamat_cawangan"),
    )
    return out.withColumn("state", tag_region("parsed_alamat_cawangan"))


def flagged_keys(flagged: DataFrame) -> DataFrame:
    return flagged.select(
        F.col("s3_path").alias("_f_doc"), F.col("bil").alias("_f_bil"), F.col("page_number").alias("_f_page")
    ).distinct()


def drop_flagged(candidates: DataFrame, flagged: DataFrame) -> DataFrame:
    """Drop candidates already flagged for the same document, serial and page (NULLs never match)."""
    f = flagged_keys(flagged)
    cond = (
        (candidates.doc_key == f._f_doc) & (candidates.bil == f._f_bil) & (candidates.page == f._f_page)
    )
    return candidates.join(f, cond, "left_anti")


def review_candidates(parsed: DataFrame, orphans: DataFrame) -> DataFrame:
    """Phase 1: parsed rows not accepted. Phase 2: loose lines whose serial was not accepted."""
    missing_any = F.exists("reasons", lambda r: r.startswith(presets.REASON_MISSING))
    table_reason = F.when(
        (F.col("leftover") != "") & missing_any,
        F.concat(F.lit(presets.REASON_CONCATENATED), F.array_join("reasons", ",")),
    ).otherwise(F.array_join("reasons", ", "))
    phase1 = parsed.filter(~F.col("accepted")).select(
        "doc_key", "page", "row_index", "bil", *RAW_COLUMNS,
        F.col("rujukan_ppm").alias("parsed_rujukan_ppm"),
        F.col("nama_cawangan").alias("parsed_nama_cawangan"),
        F.col("alamat_cawangan").alias("parsed_alamat_cawangan"),
        "state", table_reason.alias("reason"),
        F.lit(1).alias("phase"), F.col("table_order").alias("_o1"), F.col("row_index").cast("double").alias("_o2"),
        F.lit(None).cast("double").alias("_o3"), F.lit(None).cast("bigint").alias("_o4"),
        F.lit(None).cast("string").alias("line_id"),
    )
    accepted_bils = parsed.filter("accepted").select(
        F.col("doc_key").alias("_a_doc"), F.col("bil").alias("_a_bil")
    ).distinct()
    loose = orphans.join(
        accepted_bils, (orphans.doc_key == accepted_bils._a_doc) & (orphans.bil == accepted_bils._a_bil), "left_anti"
    )
    reasons = review_reasons("state", "parsed_rujukan_ppm", "parsed_nama_cawangan", "parsed_alamat_cawangan")
    phase2 = loose.select(
        "doc_key", "page", F.lit(None).cast("int").alias("row_index"), "bil",
        F.col("line_text").alias("raw_column_1_text"), F.lit("").alias("raw_column_2_text"),
        F.lit("").alias("raw_column_3_text"), F.lit("").alias("raw_column_4_text"),
        "parsed_rujukan_ppm", "parsed_nama_cawangan", "parsed_alamat_cawangan", "state",
        F.concat(F.lit(presets.REASON_ORPHAN), F.array_join(reasons, ", ")).alias("reason"),
        F.lit(2).alias("phase"), F.lit(None).cast("int").alias("_o1"), F.lit(None).cast("double").alias("_o2"),
        F.col("top").alias("_o3"), F.col("seq").alias("_o4"), "line_id",
    )
    return phase1.unionByName(phase2)


REVIEW_COLUMNS = [
    "doc_key", "page", "row_index", "bil", *RAW_COLUMNS, "parsed_rujukan_ppm", "parsed_nama_cawangan",
    "parsed_alamat_cawangan", "state", "reason",
]


def branch_review_rows(candidates: DataFrame, flagged: DataFrame, keep_line_id: bool = False) -> DataFrame:
    """One review row per document, serial and page: table rows first, then loose lines."""
    fresh = drop_flagged(candidates, flagged)
    first = Window.partitionBy("doc_key", "bil", "page").orderBy(
        "phase", F.col("_o1").asc_nulls_first(), F.col("_o2").asc_nulls_first(),
        F.col("_o3").asc_nulls_first(), F.col("_o4").asc_nulls_first(),
    )
    kept = fresh.withColumn("_n", F.row_number().over(first)).filter("_n = 1")
    cols = REVIEW_COLUMNS + (["phase", "line_id"] if keep_line_id else [])
    return kept.select(*cols)


def drop_stored_rows(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Parsed rows minus those whose (document, serial) is already saved (exact text)."""
    s = stored.select(F.col("s3_path").alias("_s_doc"), F.col("bil").alias("_s_bil")).distinct()
    cond = (parsed.doc_key == s._s_doc) & (parsed.bil == s._s_bil)
    return parsed.join(s, cond, "left_anti").select("doc_key", "table_order", "row_index", "bil", "accepted")


def drop_flagged_rows(parsed: DataFrame, orphans: DataFrame, flagged: DataFrame) -> DataFrame:
    """Review candidates (unaccepted rows and loose lines) not flagged before."""
    table = parsed.filter(~F.col("accepted")).select(
        "doc_key", "page", "bil", F.lit("table").alias("origin"), F.col("row_index").cast("string").alias("locator")
    )
    lines = orphans.select(
        "doc_key", "page", "bil", F.lit("line").alias("origin"), F.col("line_id").alias("locator")
    )
    return drop_flagged(table.unionByName(lines), flagged)

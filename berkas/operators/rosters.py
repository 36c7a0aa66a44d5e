"""Committee rosters: multi-page OCR tables -> member rows, review rows and cell audits.

Two profiles read the same cells:

* committee rosters take the header row of a document's first table and apply it by
  column index to every table of that document (continuation pages carry no header);
* the cell audit treats row 1 of every table as that table's own header, cleans
  signature and stamp lines out of every cell, and accepts or rejects each cell.

Cells, headers and rows are all keyed by ``doc_key``; header texts are matched once per
distinct text (``berkas.operators.headers``) and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berkas import presets
from berkas.functions import text as tx
from berkas.operators import blocks as B

ROW_KEY = ["doc_key", "table_no", "row_index"]


def roster_cells(blocks: DataFrame) -> DataFrame:
    """Every CELL under a table, with raw word text, cleaned content and line count."""
    numbered = B.number_tables(blocks)
    words = B.cell_children(blocks.filter(F.col("block_type").isin("CELL", "WORD")), ["WORD"], same_page=False)
    words = words.select("doc_key", "cell_id", B.join_parts("parts").alias("raw"))
    content, lines = B.normalize_text("raw")
    return numbered.join(words, ["doc_key", "cell_id"], "left").select(
        "doc_key", "seq", "page", "table_no", "row_index", "col_index",
        F.coalesce("raw", F.lit("")).alias("raw"),
        F.coalesce(content, F.lit("")).alias("content"),
        F.coalesce(lines, F.lit(0)).alias("line_count"),
        "confidence",
    )


def first_table_headers(cells: DataFrame) -> DataFrame:
    """Header cells of each document: row 1 of table 1, one per column (latest cell wins)."""
    head = cells.filter((F.col("table_no") == 1) & (F.col("row_index") == 1))
    return head.groupBy("doc_key", "col_index").agg(F.max_by("content", "seq").alias("header"))


def mapped_cells(cells: DataFrame, header_fields: DataFrame) -> DataFrame:
    """Data cells named by their document's first-table header, one per row and field.

    ``header_fields`` maps ``header`` text to ``field``. Every cell except table 1 row 1
    is data; unmapped columns are dropped; when two columns of a row share a field the
    larger column index wins.
    """
    heads = first_table_headers(cells).join(header_fields, "header", "inner").filter(F.col("field").isNotNull())
    data = cells.filter(~((F.col("table_no") == 1) & (F.col("row_index") == 1)))
    named = data.join(heads.select("doc_key", "col_index", "field"), ["doc_key", "col_index"], "inner")
    last = Window.partitionBy(*ROW_KEY, "field").orderBy(F.col("col_index").desc(), F.col("seq").desc())
    return named.withColumn("_n", F.row_number().over(last)).filter("_n = 1").drop("_n")


def pivot_rows(mapped: DataFrame) -> DataFrame:
    """One record per data row with ``values`` and ``confidences`` maps by field."""
    conf = F.coalesce("confidence", F.lit(0.0))
    return mapped.groupBy(*ROW_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "content"))).alias("values"),
        F.map_from_entries(F.collect_list(F.struct("field", conf.alias("confidence")))).alias("confidences"),
    )


def row_confidence(mapped: DataFrame) -> DataFrame:
    return mapped.groupBy(*ROW_KEY).agg(
        F.min(F.coalesce("confidence", F.lit(0.0))).alias("confidence_score"),
        F.count("*").cast("int").alias("n_cells"),
    )


def roster_rows(mapped: DataFrame) -> DataFrame:
    """Wide rows: one column per member field, row confidence, first page and raw text."""
    fields = presets.ROSTER_FIELDS + ["tahun"]
    aggs = [F.max(F.when(F.col("field") == f, F.col("content"))).alias(f) for f in fields]
    has = [F.max((F.col("field") == f).cast("int")).cast("boolean").alias(f"_has_{f}") for f in presets.ROSTER_REQUIRED]
    ordered = F.array_sort(F.collect_list(F.struct("col_index", "seq", "page", "content")))
    rows = mapped.groupBy(*ROW_KEY).agg(
        *aggs, *has,
        F.min(F.coalesce("confidence", F.lit(0.0))).alias("confidence_score"),
        ordered.alias("_cells"),
    )
    missing = F.array_compact(F.array(*[F.when(~F.col(f"_has_{f}"), F.lit(f)) for f in presets.ROSTER_REQUIRED]))
    return rows.select(
        *ROW_KEY, *fields, "confidence_score",
        missing.alias("missing"),
        F.get("_cells", 0)["page"].alias("page"),
        F.array_join(F.transform("_cells", lambda c: F.coalesce(c["content"], F.lit(""))), " | ").alias("raw_text"),
    )


def is_accepted(min_conf: float = presets.ROSTER_MIN_CONFIDENCE) -> F.Column:
    return (F.size("missing") == 0) & (F.col("confidence_score") >= min_conf)


def is_repeated_header() -> F.Column:
    return F.lower("jawatan").contains("jawatan") & F.lower("nama").contains("nama")


def accepted_members(rows: DataFrame) -> DataFrame:
    return rows.filter(is_accepted()).filter(~F.coalesce(is_repeated_header(), F.lit(False)))


def repeated_headers(rows: DataFrame) -> DataFrame:
    return rows.filter(is_accepted() & F.coalesce(is_repeated_header(), F.lit(False))).select(
        *ROW_KEY, "jawatan", "nama"
    )


def roster_rejects(rows: DataFrame) -> DataFrame:
    return rows.filter(~is_accepted()).select(
        "doc_key", "page", "table_no", "row_index", "confidence_score", "missing", "raw_text"
    )


def first_keyword_line(blocks: DataFrame, docs: DataFrame, keywords=presets.PARTY_KEYWORDS,
                       min_conf: float = presets.KEYWORD_LINE_MIN_CONFIDENCE) -> DataFrame:
    """Per document: the lower-cased text of its first confident LINE naming a keyword."""
    low = F.lower("text")
    hit = None
    for k in keywords:
        hit = low.contains(k) if hit is None else hit | low.contains(k)
    lines = blocks.filter((F.col("block_type") == "LINE") & (F.col("confidence") >= min_conf) & hit)
    first = lines.groupBy("doc_key").agg(F.min_by(low, "seq").alias("party_line"))
    return docs.select("doc_key").distinct().join(first, "doc_key", "left")


def strip_boilerplate(c, words=presets.BOILERPLATE_WORDS, max_len: int = presets.MAX_LINE_LENGTH):
    """(cleaned, n_lines) of a cell text: blank, signature/stamp and over-long lines removed."""
    lines = F.transform(F.split(F.coalesce(tx.col(c), F.lit("")), "\n"), lambda ln: tx.strip(ln))
    word_arr = F.array(*[F.lit(w) for w in words])
    kept = F.filter(
        lines, lambda ln: (ln != "") & ~F.exists(word_arr, lambda w: F.lower(ln).contains(w))
    )
    kept = F.filter(F.transform(kept, lambda ln: tx.collapse_ws(ln)), lambda ln: F.length(ln) <= max_len)
    return F.array_join(kept, "\n"), F.size(kept).cast("int")


def cleaned_cells(cells: DataFrame) -> DataFrame:
    cleaned, n = strip_boilerplate("raw")
    return cells.withColumns({"cleaned": cleaned, "n_lines": n})


def triage_cells(cleaned: DataFrame, header_fields: DataFrame,
                 min_conf: float = presets.CELL_AUDIT_MIN_CONFIDENCE) -> DataFrame:
    """Every data cell accepted or given its first failing reason, by its own table's header.

    ``header_fields`` maps cleaned header text ``header`` to ``field`` (token-sort profile).
    """
    heads = cleaned.filter(F.col("row_index") == 1).groupBy("doc_key", "table_no", "col_index").agg(
        F.max_by("cleaned", "seq").alias("header")
    ).join(header_fields, "header", "left")
    data = cleaned.filter(F.coalesce(F.col("row_index"), F.lit(0)) != 1)
    named = data.join(heads.select("doc_key", "table_no", "col_index", "field"), ["doc_key", "table_no", "col_index"], "left")
    column_name = F.when(F.coalesce(F.col("field"), F.lit("")) != "", F.col("field")).otherwise(
        F.concat(F.lit("Column_"), F.col("col_index").cast("string"))
    )
    named = named.withColumn("column_name", column_name)
    reason = (
        F.when(F.col("column_name").startswith("Column_"), F.lit("Column not in standard columns"))
        .when(F.coalesce(F.col("confidence") < min_conf, F.lit(True)), F.lit("Low confidence score"))
        .when(F.col("cleaned") == "", F.lit("Empty or invalid content"))
    )
    return named.select(
        "doc_key", "page", "table_no", "row_index", "col_index", "column_name",
        F.when(reason.isNull(), F.col("cleaned")).otherwise(F.col("raw")).alias("content"),
        "confidence", reason.alias("reason"), "seq",
    )


MEMBER_COLUMNS = ["jawatan", "nama", "no_kp", "no_telefon", "alamat", "majikan", "jantina"]
MEMBER_KEY = ["nama", "no_kp", "tahun", "parti"]


def audit_members(triaged: DataFrame, docs: DataFrame) -> DataFrame:
    """Member rows from accepted cells: a row needs accepted NAMA and NO_KP cells.

    ``docs`` holds ``doc_key, year_directory, party_line``; the party line (may be NULL)
    becomes ``parti`` and the year folder ``tahun``. Within a row the later cell of a
    field wins. ``_order`` places the rows by document, then by position in it.
    """
    ok = triaged.filter(F.col("reason").isNull())
    target = {
        "JAWATAN": "jawatan", "NAMA": "nama", "NO_KP": "no_kp", "TELEFON": "no_telefon",
        "ALAMAT": "alamat", "MAJIKAN": "majikan", "JANTINA": "jantina",
    }
    aggs = [
        F.max_by(F.when(F.col("column_name") == src, F.col("content")),
                 F.when(F.col("column_name") == src, F.col("seq"))).alias(dst)
        for src, dst in target.items()
    ]
    rows = ok.groupBy(*ROW_KEY).agg(*aggs, F.max("seq").alias("_order"))
    rows = rows.filter(F.col("nama").isNotNull() & F.col("no_kp").isNotNull())
    return rows.join(docs, "doc_key", "inner").select(
        *ROW_KEY, *MEMBER_COLUMNS,
        F.col("year_directory").alias("tahun"), F.col("party_line").alias("parti"),
        F.struct("doc_key", F.col("_order").alias("seq")).alias("_order"),
    )


def upsert_members(current: DataFrame, incoming: DataFrame, order_col: str = "_order") -> DataFrame:
    """Next member table: rows merged on (nama, no_kp, tahun, parti), NULL keys equal.

    Every non-key column takes its latest non-NULL value, ``current`` before
    ``incoming`` and ``order_col`` within each; the merge is one partial aggregation,
    so a member repeated across many documents is combined map-side.
    """
    cols = [c for c in MEMBER_COLUMNS if c not in MEMBER_KEY]
    a = current.select(*MEMBER_KEY, *cols, F.struct(F.lit(0).alias("src"), F.lit(None).cast(incoming.schema[order_col].dataType).alias("o")).alias("_ord"))
    b = incoming.select(
        *MEMBER_KEY, *cols, F.struct(F.lit(1).alias("src"), F.col(order_col).alias("o")).alias("_ord")
    )
    both = a.unionByName(b)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_ord"))).alias(c) for c in cols]
    return both.groupBy(*MEMBER_KEY).agg(*aggs, F.count("*").alias("n_sources"))


REGISTER_COLUMNS = ["jawatan", "telepon", "alamat", "majikan", "jantina", "pdf_location"]


def register_entries(triaged: DataFrame, docs: DataFrame) -> DataFrame:
    """Register entries of the members in accepted cells: a row needs a name and a number.

    ``docs`` holds ``doc_key, year_directory, party_line, received_at``. Each column is a
    struct of its value and the place it comes from, by which later values win.
    """
    ok = triaged.filter(F.col("reason").isNull())
    cell = {c: F.when(F.col("column_name") == c.upper(), F.struct("col_index", "seq", "content"))
            for c in ["nama", "no_kp", "jawatan", "telefon", "alamat", "majikan", "jantina"]}
    rows = ok.groupBy(*ROW_KEY).agg(*[F.max(v)["content"].alias(c) for c, v in cell.items()])
    rows = rows.filter("nama IS NOT NULL AND no_kp IS NOT NULL").withColumnRenamed("telefon", "telepon").join(docs, "doc_key")
    place = F.struct("received_at", *ROW_KEY).alias("place")
    values = {c: F.col("doc_key" if c == "pdf_location" else c) for c in REGISTER_COLUMNS}
    return rows.select(
        "nama", "no_kp", F.col("year_directory").alias("tahun"), F.col("party_line").alias("parti"),
        *[F.when(v.isNotNull(), F.struct(place, v.alias("value"))).alias(c) for c, v in values.items()],
    )


def merge_register(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """The next register: per member and column the value from the latest place that has one.

    Neither the order of the rows nor merging the same entries again changes the result.
    """
    return stored.unionByName(entries).groupBy(*MEMBER_KEY).agg(*[F.max(c).alias(c) for c in REGISTER_COLUMNS])


def page_progress(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per document: result pages, pages done per the ledger, the remaining page numbers."""
    per_doc = pages.groupBy("doc_key").agg(F.array_sort(F.collect_set("response_no")).alias("_pages"))
    last = ledger.groupBy(F.col("s3_path").alias("doc_key")).agg(F.max("last_processed_page").alias("_last"))
    out = per_doc.join(last, "doc_key", "left").withColumn("last_done", F.coalesce("_last", F.lit(0)).cast("int"))
    remaining = F.filter("_pages", lambda p: p > F.col("last_done"))
    return out.select(
        "doc_key", F.size("_pages").cast("int").alias("total_pages"), "last_done",
        (F.size("_pages") - F.size(remaining)).cast("int").alias("done_pages"),
        remaining.alias("remaining"), (F.size(remaining) == 0).alias("finished"),
    )


def approx_distinct(rows: DataFrame, group: str, value: str, log_entries: int = 14) -> DataFrame:
    """Distinct ``value`` count per ``group`` from one theta sketch each.

    A sketch of 2 ** ``log_entries`` values is exact below that number and within 2.5%
    above it in 99 of 100 cases. Sketches combine map-side, so no value is shuffled.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(value, log_entries))
    return rows.groupBy(group).agg(sketch.cast("bigint").alias("approx_members"), F.count("*").alias("n_rows"))


def committee_changes(rows: DataFrame) -> DataFrame:
    """How each party's committee changes from one roster year to its previous one.

    ``rows`` are accepted member rows (``party_name, tahun, no_kp``). Members are identified by the digits of their identity number (rows without one are
    left out); years are numeric year folders. Per party and year: members, members kept
    from the party's previous roster year, new members and members who left. The window
    that finds the previous year runs over distinct (party, year) rows only; members are
    compared with equi-joins on (party, year, identity), so a large party spreads over
    many tasks.
    """
    ident = F.regexp_replace("no_kp", "[^0-9]", "")
    year = F.when(F.col("tahun").rlike("^[0-9]+$"), F.col("tahun").try_cast("int"))
    m = rows.filter(F.col("no_kp").rlike("[0-9]")).select(
        "party_name", year.alias("year"), ident.alias("identity")
    ).filter(F.col("year").isNotNull()).distinct()
    years = m.select("party_name", "year").distinct().withColumn(
        "previous_year", F.lag("year").over(Window.partitionBy("party_name").orderBy("year"))
    )
    prev = m.select("party_name", F.col("year").alias("previous_year"), "identity", F.lit(True).alias("_before"))
    cur = m.join(years, ["party_name", "year"], "inner").join(prev, ["party_name", "previous_year", "identity"], "left")
    counts = cur.groupBy("party_name", "year", "previous_year").agg(
        F.count("*").alias("n_members"),
        F.count_if(F.coalesce("_before", F.lit(False))).alias("n_kept"),
    )
    # members of the previous roster year who are not in this year's roster
    left_ = (
        years.filter(F.col("previous_year").isNotNull())
        .join(m.withColumnRenamed("year", "previous_year"), ["party_name", "previous_year"], "inner")
        .join(m, ["party_name", "year", "identity"], "left_anti")
        .groupBy("party_name", "year").agg(F.count("*").alias("n_left"))
    )
    return counts.join(left_, ["party_name", "year"], "left").select(
        "party_name", F.col("year").cast("int"), F.col("previous_year").cast("int"), "n_members", "n_kept",
        (F.col("n_members") - F.col("n_kept")).alias("n_new"),
        F.when(F.col("previous_year").isNull(), F.lit(0)).otherwise(F.coalesce("n_left", F.lit(0))).cast("bigint").alias("n_left"),
    )

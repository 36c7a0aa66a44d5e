"""Operators over the flattened OCR block table (one row per block, ``doc_key`` + ``seq``).

Block ids are unique only inside a document, so every join here carries ``doc_key``.
Edges are exploded with their position so that list order survives as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berkas.functions import text as tx


def edges(blocks: DataFrame, rel_type: str, outer: bool = False) -> DataFrame:
    """One row per id listed by a block's ``rel_type`` relationships, with its position.

    Positions run over all lists of that type in order. With ``outer`` a block that
    lists nothing still gives one row with NULL ``edge_pos`` and ``child_id``.
    """
    ids = F.flatten(
        F.transform(
            F.filter(F.coalesce("relationships", F.array()), lambda r: r["type"] == rel_type),
            lambda r: F.coalesce(r["ids"], F.array().cast("array<string>")),
        )
    )
    explode = F.posexplode_outer if outer else F.posexplode
    return blocks.select(
        "doc_key", "block_id", "seq", "page", explode(ids).alias("edge_pos", "child_id")
    )


def pages_with_page_block(blocks: DataFrame) -> DataFrame:
    return blocks.filter(F.col("block_type") == "PAGE").select("doc_key", "page").distinct()


def on_real_pages(blocks: DataFrame) -> DataFrame:
    """Blocks on pages that have a PAGE block; other pages are ignored."""
    return blocks.join(pages_with_page_block(blocks), ["doc_key", "page"], "left_semi")


def table_cells(blocks: DataFrame) -> DataFrame:
    """TABLE -> CELL by CHILD edge, on the table's own page (pages without PAGE ignored)."""
    real = on_real_pages(blocks.filter(F.col("block_type").isin("PAGE", "TABLE", "CELL")))
    tables = real.filter(F.col("block_type") == "TABLE")
    cells = real.filter(F.col("block_type") == "CELL").select(
        "doc_key", F.col("block_id").alias("cell_id"), F.col("page").alias("cell_page"),
        "row_index", "col_index", "confidence", F.col("seq").alias("cell_seq"),
    )
    links = edges(tables, "CHILD").withColumnRenamed("block_id", "table_id")
    joined = links.join(
        cells,
        (links.doc_key == cells.doc_key) & (links.child_id == cells.cell_id) & (links.page == cells.cell_page),
        "inner",
    )
    return joined.select(
        links.doc_key, "table_id", F.col("edge_pos").cast("int").alias("edge_pos"), "cell_id",
        links.page, "row_index", "col_index", "confidence", "cell_seq",
        F.col("seq").alias("table_seq"),
    )


def cell_children(blocks: DataFrame, child_types: list[str], same_page: bool) -> DataFrame:
    """Every CELL with the ordered texts of its CHILD blocks of ``child_types``.

    Returns ``doc_key, cell_id, page, parts`` where ``parts`` is an array of
    ``struct(edge_pos, block_id, text, confidence)`` in edge order (NULL texts kept).
    """
    cells = blocks.filter(F.col("block_type") == "CELL")
    links = edges(cells, "CHILD", outer=True).withColumnRenamed("block_id", "cell_id")
    kids = blocks.filter(F.col("block_type").isin(child_types)).select(
        "doc_key", F.col("block_id").alias("kid_id"), F.col("page").alias("kid_page"),
        F.col("text").alias("kid_text"), F.col("confidence").alias("kid_conf"),
    )
    cond = (links.doc_key == kids.doc_key) & (links.child_id == kids.kid_id)
    if same_page:
        cond = cond & (links.page == kids.kid_page)
    joined = links.join(kids, cond, "left")
    part = F.when(
        F.col("kid_id").isNotNull(),
        F.struct(
            F.col("edge_pos").alias("edge_pos"), F.col("kid_id").alias("block_id"),
            F.col("kid_text").alias("text"), F.col("kid_conf").alias("confidence"),
        ),
    )
    return joined.groupBy(links.doc_key, "cell_id", "page").agg(
        F.array_sort(F.collect_list(part)).alias("parts")
    )


def join_parts(parts) -> F.Column:
    """Texts of ordered parts joined by one space; NULL texts are skipped."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), " ")


def cell_text(blocks: DataFrame) -> DataFrame:
    """Text of every CELL from its child words (roster rule) and words or lines (branch rule)."""
    words = cell_children(blocks, ["WORD"], same_page=False).select(
        "doc_key", "cell_id", "page", join_parts("parts").alias("words_text")
    )
    any_kids = cell_children(blocks, ["WORD", "LINE"], same_page=True).select(
        "doc_key", "cell_id", tx.strip(join_parts("parts")).alias("any_text")
    )
    return words.join(any_kids, ["doc_key", "cell_id"], "inner")


def query_answers(blocks: DataFrame) -> DataFrame:
    """Every QUERY block with the ordered texts of the blocks its ANSWER edges name."""
    queries = blocks.filter(F.col("block_type") == "QUERY")
    links = edges(queries, "ANSWER", outer=True).withColumnRenamed("block_id", "query_id")
    targets = blocks.select(
        "doc_key", F.col("block_id").alias("answer_id"), F.col("text").alias("answer_text")
    )
    joined = links.join(
        targets, (links.doc_key == targets.doc_key) & (links.child_id == targets.answer_id), "left"
    )
    found = F.when(
        F.col("answer_id").isNotNull(), F.struct("edge_pos", F.col("answer_text").alias("text"))
    )
    agg = joined.groupBy(links.doc_key, "query_id").agg(
        F.array_sort(F.collect_list(found)).alias("_found"),
        F.count("child_id").cast("int").alias("n_ids"),
    )
    meta = queries.select("doc_key", F.col("block_id").alias("query_id"), "seq", "page", "query_text")
    return meta.join(agg, ["doc_key", "query_id"], "inner").select(
        "doc_key", "query_id", "seq", "page", "query_text",
        F.transform("_found", lambda p: p["text"]).alias("answers"), "n_ids",
    )


def number_tables(blocks: DataFrame) -> DataFrame:
    """Each CELL with the number of TABLE blocks before it in block order (pages ignored)."""
    tc = blocks.filter(F.col("block_type").isin("TABLE", "CELL"))
    running = Window.partitionBy("doc_key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = tc.withColumn(
        "table_no", F.sum((F.col("block_type") == "TABLE").cast("int")).over(running).cast("int")
    )
    return numbered.filter((F.col("block_type") == "CELL") & (F.col("table_no") > 0)).select(
        "doc_key", "seq", F.col("block_id").alias("cell_id"), "table_no", "row_index", "col_index",
        "page", "confidence", "relationships",
    )


def reading_order(blocks: DataFrame) -> DataFrame:
    """LINE and TABLE blocks ranked per document by page, top, lines first, block order."""
    cand = on_real_pages(blocks.filter(F.col("block_type").isin("PAGE", "LINE", "TABLE"))).filter(
        F.col("block_type") != "PAGE"
    )
    order = Window.partitionBy("doc_key").orderBy(
        F.col("page").asc_nulls_first(), F.col("top").asc_nulls_first(),
        (F.col("block_type") == "TABLE").cast("int"), "seq",
    )
    return cand.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "doc_key", "seq", "block_id", "block_type", "page", "top", "rank"
    )


def next_line(blocks: DataFrame) -> DataFrame:
    """For every block, the first LINE after it in block order (pages ignored).

    Ordered backwards, the nearest later LINE is the last one seen so far, which a
    running frame finds in one pass.
    """
    backwards = Window.partitionBy("doc_key").orderBy(F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    line = F.when(F.col("block_type") == "LINE", F.struct(F.col("block_id").alias("id"), "text"))
    nxt = F.last(line, ignorenulls=True).over(backwards)
    return blocks.select("doc_key", "seq", "block_id", "block_type", "text").withColumn("_next", nxt).select(
        "doc_key", "seq", "block_id",
        F.col("_next.id").alias("next_line_id"), F.col("_next.text").alias("next_line_text"),
    )


def normalize_text(c) -> tuple[F.Column, F.Column]:
    """(content, line_count): whitespace runs made one space and trimmed; 1 + newlines."""
    c = tx.col(c)
    content = F.when(c == "", F.lit("")).otherwise(tx.collapse_ws(c))
    lines = F.when(tx.is_empty(c), F.lit(0)).otherwise(1 + tx.count_char(c, "\n")).cast("int")
    return content, lines


def normalize_cells(cell_texts: DataFrame) -> DataFrame:
    content, lines = normalize_text("words_text")
    return cell_texts.select("doc_key", "cell_id", content.alias("content"), lines.alias("line_count"))

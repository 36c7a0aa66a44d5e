"""Mixing of sources to target shares by proportionate-fair (Pfair) scheduling.

A source with a share w of the mixture releases its k-th turn at (k-1)/w, and it is due by
the middle of the time until the next release, (k-1/2)/w. The earliest deadline is served
first. One queue of all sources would be a single long loop, so they meet in a tree: two
sides at a time, with the shares of all sources on each. Between two sides the order by
deadlines has a closed form. A turn's place among all turns follows from the steps to the
root, each row finds its own, and any number of sources keep their exact shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berkas.llm.scratch import Scratch

# A turn is half a block: sources stay less than two turns away from their shares.
BLOCK_DOCS = 8
# 1 mixes in proportion to the sources' documents, 0 gives all sources equal shares.
EVENNESS = 0.5
# Documents of one source are numbered in so many independent parts.
NUMBERING_PARTS = 4_096
# Shares are whole numbers of these units; the smallest share still brings a source to its end.
SHARE_UNITS, LEAST_SHARE = 10**12, 10**3


def source_shares(counts: DataFrame, evenness: float, shares: dict[str, float] | None = None) -> DataFrame:
    """Each source's ``share`` in units. ``counts``: source, n.

    Sources that ``shares`` does not name divide what it leaves, in proportion to n ** evenness.
    """
    given = F.create_map(*(F.lit(x) for pair in (shares or {}).items() for x in pair)).cast("map<string,double>")
    counts = counts.withColumn("given", F.try_element_at(given, F.col("source")))
    total = counts.filter("given IS NULL").agg(F.sum(F.pow("n", F.lit(evenness)))).first()[0]
    left = max(0.0, 1.0 - sum((shares or {}).values()))
    share = F.coalesce("given", F.lit(left) * F.pow("n", F.lit(evenness)) / F.lit(total or 1.0))
    return counts.select("source", F.greatest(F.lit(LEAST_SHARE), F.round(share * SHARE_UNITS)).cast("long").alias("share"))


def step(own: Column, other: Column, first: Column) -> Column:
    """One meeting of two sides: their shares, and whether this side goes first if both are due at once."""
    return F.struct(own.alias("own"), other.alias("other"), first.alias("first"))


def paths_to_root(shares: DataFrame) -> DataFrame:
    """The steps of each source (source, share) from its leaf to the root: source, path.

    Sources of one ``size``, with shares less than a factor of two apart, meet in a balanced
    tree. The sizes then meet one after another, the smallest first. So the shares of a path
    grow fast enough for the rounding of all its steps to stay below two turns.
    """
    order = Window.partitionBy("size").orderBy(F.desc("share"), "source")
    leaves = shares.withColumn("size", -F.length(F.bin("share"))).withColumn("leaf", (F.row_number().over(order) - 1).cast("long"))
    depth = F.length(F.bin(F.count("*").over(Window.partitionBy("size"))))
    levels = leaves.withColumn("depth", depth).withColumn("level", F.explode(F.sequence(F.lit(0), F.col("depth")))).withColumn("node", F.expr("shiftright(leaf, level)"))
    nodes = levels.groupBy("size", "level", "node").agg(F.sum("share").alias("own"))
    pair = Window.partitionBy("size", "level", F.shiftright("node", 1))
    met = nodes.withColumn("other", F.sum("own").over(pair) - F.col("own")).filter("other > 0")
    met = met.select("size", "level", "node", step(F.col("own"), F.col("other"), F.col("node") % 2 == 0).alias("step"))
    inside = levels.join(met, ["size", "level", "node"], "left").groupBy("source", "size").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("step").isNotNull(), F.struct("level", "step")))), lambda x: x["step"]).alias("inside"))

    # one row per size, of which there are no more than binary digits in a share
    by_size = Window.orderBy("size")
    sizes = nodes.filter("level = 0").groupBy("size").agg(F.sum("own").alias("own"))
    smaller = F.coalesce(F.sum("own").over(by_size.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    sizes = sizes.withColumn("smaller", smaller)
    larger = F.collect_list(step(F.col("smaller"), F.col("own"), F.lit(False))).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    meeting = F.filter(F.array(step(F.col("own"), F.col("smaller"), F.lit(True))), lambda s: s["other"] > 0)
    outside = F.concat(meeting, F.reverse(larger))
    return inside.join(sizes.select("size", outside.alias("outside")), "size").select("source", F.concat("inside", "outside").alias("path"))


def served_at(turn: Column, path: Column) -> Column:
    """The slot, from 0, in which a source's ``turn``, from 0, is served."""

    def merged(n: Column, at: Column) -> Column:
        # turns of the other side that are due before the n-th of this one; whole numbers keep slots unique
        due = (2 * n - 1).cast("decimal(19,0)") * at["other"].cast("decimal(18,0)") + at["own"] - at["first"].cast("int")
        return n + F.call_function("div", due, 2 * at["own"])

    return F.aggregate(path, turn.cast("long") + 1, merged) - 1


def mix_sources(docs: DataFrame, source: str = "source", evenness: float = EVENNESS, block_docs: int = BLOCK_DOCS, shares: dict[str, float] | None = None) -> DataFrame:
    """The place of every row of ``docs`` (doc_id, source) in the mixture.

    Columns: doc_id, source, slot, place. Reading by (slot, place) gives the mixture: a
    slot is one turn of a source, half of ``block_docs`` documents. Until a source runs out,
    it is less than one block away from its share; its later slots stay empty and the others
    keep their proportions. Every row appears once. Rows without a source or with an empty
    one count as one source; repeated rows get places of their own.

    ``shares`` sets the target weights of sources, from 0 to 1 of the mixture. The other
    sources divide the rest by ``evenness``. A source without any weight comes last.
    """
    turn_docs = max(1, block_docs // 2)
    with Scratch(docs.sparkSession) as scratch:
        # a hash of the id deals even a source with most of the documents over many tasks
        part = F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING_PARTS)).cast("int")
        name = F.coalesce(F.col(source).cast("string"), F.lit(""))
        rows = docs.select("doc_id", F.col(source).alias("own_source"), name.alias("source"), part.alias("part"))
        parts = scratch.save(rows.groupBy("source", "part").agg(F.count("*").alias("n")), "parts")
        weights = scratch.save(source_shares(parts.groupBy("source").agg(F.sum("n").alias("n")), evenness, shares), "shares")
        paths = scratch.save(paths_to_root(weights), "paths")

        earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = parts.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).join(paths, "source")
        inside = Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
        numbered = rows.withColumn("number", F.row_number().over(inside) - 1).join(offsets, ["source", "part"])
        number = F.col("before") + F.col("number")
        slot = served_at(F.floor(number / turn_docs), F.col("path"))
        return scratch.keep(numbered.select("doc_id", F.col("own_source").alias("source"), slot.alias("slot"), (number % turn_docs).cast("int").alias("place")))


def in_mixed_order(docs: DataFrame, source: str = "source", shares: dict[str, float] | None = None) -> DataFrame:
    """``docs`` sorted into the mixture, so that files read one after another follow it.

    Rows that share a doc_id and source take the first place of those rows.
    """
    places = mix_sources(docs, source, shares=shares).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.struct("slot", "place").alias("_at"))
    first = places.groupBy("_id", "_source").agg(F.min("_at").alias("_at"))
    same = docs["doc_id"].eqNullSafe(first["_id"]) & docs[source].eqNullSafe(first["_source"])
    return docs.join(first, same).orderBy(first["_at"]).select(*(docs[c] for c in docs.columns))


def stored_place() -> Column:
    """A row's place in a table that was written in order, from the Parquet files it is read from.

    Spark numbers the files of a write by the order of their rows.
    """
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long") * 1_000
    split = F.regexp_extract("_metadata.file_name", r"\.?c(\d{3})\.", 1).cast("long")
    return F.shiftleft(file + split, 33) + F.col("_metadata.row_index")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a mixture that evens out the sources."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""The storage inventory: documents, folders, routing to document families, party ids.

Input is the key inventory (``object_keys``): one row per object, a trailing ``/``
marks a folder. Everything is derived from key strings with column expressions;
folders come from key prefixes, so empty folders known only from markers count too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berkas import presets
from berkas.functions import text as tx
from berkas.functions.ranking import global_rank


def scan_documents(keys: DataFrame) -> DataFrame:
    """Every PDF key (any depth, ``.pdf`` in any case) with party, file name, size and time."""
    k = F.col("object_key")
    return keys.filter(tx.is_pdf_key(k)).select(
        k.alias("doc_key"),
        F.when(k.contains("/"), F.substring_index(k, "/", 1)).alias("party_name"),
        tx.last_segment(k).alias("filename"),
        "size_bytes",
        "last_modified",
    )


def folder_prefixes(keys: DataFrame) -> DataFrame:
    """One row per (key, folder prefix): ``folder``, ``depth`` and whether the key is an
    object directly inside that folder."""
    segs = tx.segments("object_key")
    n = F.size(segs) - 1
    exploded = keys.select(
        "object_key", segs.alias("_segs"), n.alias("_n")
    ).filter(F.col("_n") >= 1).select(
        "object_key", "_segs", "_n", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("depth")
    )
    return exploded.select(
        "object_key",
        F.concat(F.array_join(F.slice("_segs", 1, F.col("depth")), "/"), F.lit("/")).alias("folder"),
        F.col("depth").cast("int").alias("depth"),
        F.get("_segs", F.col("depth") - 1).alias("name"),
        ((F.col("depth") == F.col("_n")) & ~F.col("object_key").endswith("/")).alias("direct_object"),
        ((F.col("depth") == F.col("_n")) & tx.is_pdf_key("object_key")).alias("direct_pdf"),
    )


def list_folders(keys: DataFrame) -> DataFrame:
    """The whole folder tree with parent, name, depth and direct object count."""
    pre = folder_prefixes(keys)
    agg = pre.groupBy("folder").agg(
        F.max("depth").alias("depth"),
        F.max("name").alias("name"),
        F.sum(F.col("direct_object").cast("long")).alias("n_objects"),
    )
    parent = F.when(
        F.col("depth") > 1,
        F.concat(F.array_join(F.slice(tx.segments("folder"), 1, F.col("depth") - 1), "/"), F.lit("/")),
    ).otherwise(F.lit(""))
    return agg.select("folder", parent.alias("parent"), "name", "depth", "n_objects")


def route_documents(keys: DataFrame) -> DataFrame:
    """One row per (PDF, document family) its folder path names; a type folder can name two."""
    k = F.col("object_key")
    segs = tx.segments(k)
    n = F.size(segs)

    def s(i):
        return F.get(segs, i - 1)

    head_office_cert = (n == 6) & (s(2) == "Induk") & (s(3) == "Sijil")
    low_type = F.lower(s(5))
    cert_families = F.array_compact(
        F.array(*[F.when(low_type.contains(f), F.lit(f)) for f in presets.HEAD_OFFICE_FAMILIES])
    )
    branch_cert = (n >= 6) & (s(2) == "Cawangan") & (s(3) == "Sijil") & s(4).isin(list(presets.BRANCH_FAMILIES.values()))
    roster = (n == 5) & (s(2) == "Induk") & (s(3) == "Senarai AJK")
    constitution = (n == 5) & (s(2) == "Induk") & (s(3) == "Perlembagaan")
    branch_list = (n >= 5) & (s(2) == "Cawangan") & (s(3) == "KMC")
    families = (
        F.when(head_office_cert, cert_families)
        .when(branch_cert, F.array(F.lower(s(4))))
        .when(roster, F.array(F.lit("ajk")))
        .when(constitution, F.array(F.lit("perlembagaan")))
        .when(branch_list, F.array(F.lit("kmc")))
    )
    year = F.when(head_office_cert | roster | constitution | branch_list, s(4)).when(branch_cert, s(5))
    pdfs = keys.filter(tx.is_pdf_key(k)).select(
        k.alias("doc_key"),
        families.alias("_families"),
        s(1).alias("party_name"),
        year.alias("year_directory"),
        F.when(head_office_cert, s(5)).alias("type_folder"),
        tx.last_segment(k).alias("filename"),
    )
    return pdfs.select(
        "doc_key", F.explode("_families").alias("family"), "party_name", "year_directory",
        "type_folder", "filename",
    )


def numeric_year(c, trim: bool = True):
    """The integer value of an all-ASCII-digit year folder, else NULL."""
    c = tx.col(c)
    if trim:
        c = tx.strip(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def filter_years(routes: DataFrame, min_year: int = presets.MIN_BRANCH_YEAR) -> DataFrame:
    """Branch-list documents under a numeric year folder of ``min_year`` or later.

    A folder named by a longer number, such as a time stamp, counts as later; its ``year``
    is NULL when the number is no 32-bit integer.
    """
    folder = tx.strip("year_directory")
    digits, least = F.ltrim(folder, F.lit("0")), str(min_year)
    later = (F.length(digits) > len(least)) | ((F.length(digits) == len(least)) & (digits >= least))
    return (
        routes.filter((F.col("family") == "kmc") & folder.rlike("^[0-9]+$") & later)
        .select("doc_key", "party_name", folder.try_cast("int").alias("year"), "filename")
    )


def first_matching_folder(keys: DataFrame, keyword: str = "bendera") -> DataFrame:
    """Per party and year, the smallest type folder (binary order) whose name contains
    ``keyword``, even when it holds no PDF; with the candidate and PDF counts."""
    pre = folder_prefixes(keys)
    segs = tx.segments("folder")
    type_folders = pre.filter(
        (F.col("depth") == 5) & (F.get(segs, 1) == "Induk") & (F.get(segs, 2) == "Sijil")
    ).groupBy("folder").agg(
        F.max("name").alias("type_folder"),
        F.sum(F.col("direct_pdf").cast("long")).alias("n_pdfs"),
    ).select(
        F.get(tx.segments("folder"), 0).alias("party_name"),
        F.get(tx.segments("folder"), 3).alias("year_directory"),
        "type_folder", "n_pdfs",
    ).filter(F.lower("type_folder").contains(keyword))
    return type_folders.groupBy("party_name", "year_directory").agg(
        F.min_by(F.struct("type_folder", "n_pdfs"), "type_folder").alias("_pick"),
        F.count("*").alias("n_candidates"),
    ).select(
        "party_name", "year_directory", F.col("_pick.type_folder").alias("type_folder"),
        "n_candidates", F.col("_pick.n_pdfs").alias("n_pdfs"),
    )


def coverage_audit(keys: DataFrame, min_year: int = presets.MIN_BRANCH_YEAR) -> DataFrame:
    """Per party: does a branch-list folder exist, how many year folders, how many eligible."""
    k = F.col("object_key")
    segs = tx.segments(k)
    parties = keys.filter(k.contains("/")).select(F.substring_index(k, "/", 1).alias("party_name")).distinct()
    under_kmc = (F.get(segs, 1) == "Cawangan") & (F.get(segs, 2) == "KMC") & (F.size(segs) >= 4)
    kmc_keys = keys.filter(under_kmc).select(
        F.get(segs, 0).alias("party_name"),
        # a child folder exists when the key goes at least one folder below KMC/
        F.when(F.size(segs) >= 5, F.get(segs, 3)).alias("year_folder"),
        tx.is_pdf_key(k).alias("is_pdf"),
    )
    eligible = numeric_year("year_folder", trim=False) >= min_year
    per_party = kmc_keys.groupBy("party_name").agg(
        F.count_distinct("year_folder").alias("n_year_folders"),
        F.count_distinct(F.when(eligible, F.col("year_folder"))).alias("n_eligible"),
        F.sum((F.col("is_pdf") & F.coalesce(eligible, F.lit(False))).cast("long")).alias("n_pdfs"),
    )
    status = (
        F.when(F.col("n_year_folders").isNull(), F.lit("no_branch_folder"))
        .when(F.col("n_year_folders") == 0, F.lit("no_year_folders"))
        .otherwise(F.lit("has_year_folders"))
    )
    return parties.join(per_party, "party_name", "left").select(
        "party_name", status.alias("status"),
        F.coalesce("n_year_folders", F.lit(0)).cast("long").alias("n_year_folders"),
        F.coalesce("n_eligible", F.lit(0)).cast("long").alias("n_eligible"),
        F.coalesce("n_pdfs", F.lit(0)).cast("long").alias("n_pdfs"),
    )


def corpus_catalog(keys: DataFrame) -> DataFrame:
    """Party -> section -> folder with the sorted distinct PDF file names below it."""
    k = F.col("object_key")
    segs = tx.segments(k)
    files = keys.filter(tx.is_pdf_key(k) & (F.size(segs) >= 4)).select(
        F.get(segs, 0).alias("party_name"), F.get(segs, 1).alias("section"),
        F.get(segs, 2).alias("folder"), tx.last_segment(k).alias("filename"),
    ).distinct()
    return files.groupBy("party_name", "section", "folder").agg(
        F.sort_array(F.collect_list("filename")).alias("files"),
    ).select("party_name", "section", "folder", "files", F.size("files").cast("int").alias("n_files"))


def party_folders(keys: DataFrame) -> DataFrame:
    k = F.col("object_key")
    return keys.filter(k.contains("/")).select(F.substring_index(k, "/", 1).alias("s3_party_name")).distinct()


def register_parties(keys: DataFrame, registry: DataFrame) -> DataFrame:
    """Next snapshot of the party dimension: new folder names get dense ids after the max.

    New names are numbered in binary name order by a distributed ranking; existing rows
    and ids are kept as they are.
    """
    known = registry.select("s3_party_name")
    new = party_folders(keys).join(known, "s3_party_name", "left_anti")
    top = registry.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = global_rank(new, [F.col("s3_party_name")], "id", start=int(top) + 1).select(
        "id", "s3_party_name", F.lit(None).cast("string").alias("party_name")
    )
    return registry.select("id", "s3_party_name", "party_name").unionByName(numbered)


def party_ids(registry: DataFrame) -> DataFrame:
    """Smallest id per exact folder name (a name registered twice takes the smaller id)."""
    return registry.groupBy("s3_party_name").agg(F.min("id").alias("party_id"))


def attach_party_id(docs: DataFrame, registry: DataFrame, default=None, name_col: str = "party_name") -> DataFrame:
    ids = party_ids(registry).withColumnRenamed("s3_party_name", "_pname")
    out = docs.join(ids, docs[name_col] == ids["_pname"], "left").drop("_pname")
    if default is not None:
        out = out.withColumn("party_id", F.coalesce("party_id", F.lit(default).cast("bigint")))
    return out


def processed_paths(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("is_processed") == F.lit(True)).select(F.col("s3_path").alias("doc_key")).distinct()


def pending_documents(routes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Routed documents (branch lists excluded) the ledger does not mark processed."""
    return routes.filter(F.col("family") != "kmc").join(processed_paths(ledger), "doc_key", "left_anti").select(
        "doc_key", "family", "party_name", "year_directory", "filename"
    )


def duplicate_scans(docs: DataFrame) -> DataFrame:
    """PDFs that share a storage checksum: copies, their keys and how many parties hold them."""
    return (
        docs.groupBy("etag")
        .agg(
            F.count("*").alias("n_copies"),
            F.sort_array(F.collect_list("doc_key")).alias("doc_keys"),
            F.count_distinct("party_name").alias("n_parties"),
        )
        .filter(F.col("n_copies") >= 2)
    )

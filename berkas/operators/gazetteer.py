"""Places named in addresses, looked up in a table of any size.

An address is cut into its words and the characters between them. Every run of them that
could be a name is joined with the table, so the work grows with the addresses and not with
the names, and no name needs a pattern of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berkas.functions import text as tx

# A word of letters and digits, or one other character.
PIECE = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]"
POSTCODE_PLACE = r"^[0-9]{5} ([^0-9]+)$"


def plain(text) -> Column:
    """Lower case, with white space runs as one space, trimmed."""
    return F.lower(tx.collapse_ws(text))


def pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def named_places(addresses: DataFrame, text: str, names: DataFrame) -> DataFrame:
    """``addresses`` joined with each of ``names`` (name, in plain form, ...) that their text names.

    A name stands in a text where no letter or digit is right before or after it. A name
    that stands there several times gives one row each time.
    """
    sizes = F.array(*[F.lit(r.n) for r in names.select(F.size(pieces(F.col("name"))).alias("n")).distinct().collect() if r.n > 0]).cast("array<int>")

    def word_at(i: Column) -> Column:
        return F.coalesce(F.get("_pieces", i).rlike(r"^[\p{L}\p{N}]"), F.lit(False))

    def runs(i: Column) -> Column:
        def outside(n: Column) -> Column:
            first, last = word_at(i), word_at(i + n - 1)
            return (first | ~word_at(i - 1)) & (last | ~word_at(i + n))

        fitting = F.filter(sizes, lambda n: (i + n <= F.size("_pieces")) & outside(n))
        return F.transform(fitting, lambda n: F.array_join(F.slice("_pieces", i + 1, n), ""))

    cut = addresses.withColumn("_pieces", pieces(plain(text))).filter(F.size("_pieces") > 0)
    found = cut.withColumn("name", F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_pieces") - 1), runs))))
    return found.drop("_pieces").join(names, "name")


def place_table(branches: DataFrame) -> DataFrame:
    """Places that follow a postcode in saved addresses: name, region, n_branches, share.

    The region is the one that most branches of the place have, ties to the smaller name;
    ``share`` is their part of ``n_branches``.
    """
    known = branches.filter(tx.strip("state") != "")
    parts = known.select("id", "state", F.explode(F.split(plain("alamat_cawangan"), ",")).alias("part"))
    named = parts.select("id", "state", F.regexp_extract(F.trim("part"), POSTCODE_PLACE, 1).alias("name")).filter("name != ''").distinct()
    regions = named.groupBy("name", "state").agg(F.count("*").alias("n"))
    return regions.groupBy("name").agg(
        F.min_by("state", F.struct(-F.col("n"), "state")).alias("region"), F.sum("n").alias("n_branches"), (F.max("n") / F.sum("n")).alias("share"))


def suggest_regions(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The longest place that each row's address names, with its region; ties to the smaller name.

    ``rows``: doc_key, page, bil, parsed_alamat_cawangan. Rows that name no place stay, with NULLs.
    """
    key = ["doc_key", "page", "bil"]
    found = named_places(rows.select(*key, "parsed_alamat_cawangan"), "parsed_alamat_cawangan", places)
    values = F.struct(F.col("name").alias("place"), "region", "n_branches", "share")
    best = found.groupBy(*key).agg(F.min_by(values, F.struct(-F.length("name"), "name")).alias("best"))
    best = best.select(*[F.col(c).alias(f"_{c}") for c in key], "best")
    same = F.expr(" AND ".join(f"{c} <=> _{c}" for c in key))
    return rows.select(*key).join(best, same, "left").select(*key, "best.*")

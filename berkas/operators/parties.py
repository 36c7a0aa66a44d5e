"""What the filings say about parties as a whole, and the people who serve them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berkas.functions import text as tx
from berkas.operators.comparisons import plain
from berkas.operators.corpus import party_folders

IDENTITY_DIGITS = 12


def folder_year(c: str) -> Column:
    """The first four digits in a row of a year folder's name; NULL without any."""
    return tx.regex_group(c, "[0-9]{4}", 0).cast("int")


def merged_registry(registry: DataFrame, keys: DataFrame) -> DataFrame:
    """For each row of the party dimension the row that stays for its party.

    Names that differ only by case and white space are one party; rows with a blank name
    stay apart. The smallest id that names a folder stays, else the smallest of all. Its
    display name is its own or that of the smallest id with one.
    """
    folders = party_folders(keys).withColumn("is_folder", F.lit(True))
    name, shown = plain("s3_party_name"), tx.strip("party_name") != ""
    rows = registry.select("id", "s3_party_name", "party_name").join(folders, "s3_party_name", "left")
    rows = rows.withColumn("party", F.when(name != "", name).otherwise(F.concat(F.lit(" "), F.col("id"))))
    kept = rows.groupBy("party").agg(
        F.min(F.struct(F.col("is_folder").isNull().alias("no_folder"), "id", "s3_party_name", F.when(shown, F.col("party_name")).alias("party_name"))).alias("kept"),
        F.min(F.when(shown, F.struct("id", "party_name"))).alias("shown"))
    return rows.select("id", "party").join(kept, "party").select(
        "id", F.col("kept.id").alias("kept_id"), "kept.s3_party_name", F.coalesce("kept.party_name", "shown.party_name").alias("party_name"))


def latest_entries(rows: DataFrame, fields: list[str], entries: str, year: str) -> DataFrame:
    """Each party's distinct entries of its latest year that has any, sorted by their fields.

    ``rows``: party_name, year and the fields. Rows without a year are older than all others.
    """
    dated = rows.select("party_name", F.coalesce("year", F.lit(-1)).alias("year"), F.struct(*fields).alias("entry")).distinct()
    last = dated.groupBy("party_name").agg(F.max("year").alias("year"))
    found = dated.join(last, ["party_name", "year"]).groupBy("party_name", "year").agg(F.array_sort(F.collect_list("entry")).alias(entries))
    return found.select("party_name", F.nullif("year", F.lit(-1)).alias(year), entries)


def party_profiles(routes: DataFrame, details: DataFrame, members: DataFrame, branches: DataFrame) -> DataFrame:
    """One record per party: name and head office, latest committee and latest branches.

    ``members`` (party_name, year, jawatan, nama) and ``branches`` (party_name, year,
    nama_cawangan, alamat_cawangan, state) hold all years. Identity numbers stay out.
    """
    committee = latest_entries(members, ["jawatan", "nama"], "committee", "committee_year")
    listed = latest_entries(branches, ["nama_cawangan", "alamat_cawangan", "state"], "branches", "branch_year")
    out = routes.select("party_name").distinct()
    for part in (details.select("party_name", "current_name", "current_address"), committee, listed):
        out = out.join(part, "party_name", "left")

    def filled(name: str) -> Column:
        return F.coalesce(name, F.array().cast(out.schema[name].dataType)).alias(name)

    return out.select("party_name", "current_name", "current_address", "committee_year", filled("committee"), "branch_year", filled("branches"))


def misread_identities(people: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect identities of one name which differ in a single digit.

    ``people``: identity, name. Without one of their digits such identities are equal, so each
    is looked up once for every digit left out. At most ten identities meet in a group.
    """
    left_out = people.filter("name != ''").distinct().withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(IDENTITY_DIGITS))))
    rest = F.expr("concat(substring(identity, 1, place - 1), substring(identity, place + 1))")
    groups = left_out.groupBy("name", "place", rest.alias("rest")).agg(F.min("identity").alias("b"), F.collect_list("identity").alias("all"))
    return groups.filter("size(all) > 1").select(F.explode("all").alias("a"), "b").filter("a != b").distinct()


def smallest_linked(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest node that links (a, b) lead to, over any number of steps: node, smallest.

    Every node hears the smallest node that its neighbours know and passes it on to the one
    that it knew before; then it takes what its new one knows. Chains so shorten by about
    half with every turn. ``store`` writes each turn's result.
    """
    both = store(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    known = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("smallest")))
    while True:
        heard = both.join(known, both["b"] == known["node"]).groupBy("a").agg(F.min("smallest").alias("heard"))
        news = known.join(heard, known["node"] == heard["a"]).select("node", "smallest", "heard")
        own = news.select("node", F.least("smallest", "heard").alias("near"), "smallest")
        passed = news.select(F.col("smallest").alias("node"), F.col("heard").alias("near"), F.lit(None).cast(own.schema["smallest"].dataType).alias("smallest"))
        told = store(own.unionByName(passed).groupBy("node").agg(F.min("near").alias("near"), F.max("smallest").alias("smallest")))
        far = told.select(F.col("node").alias("near"), F.col("near").alias("far"))
        turn = store(told.join(far, "near").select("node", F.least("near", "far").alias("next"), "smallest"))
        known = turn.select("node", F.col("next").alias("smallest"))
        if turn.filter("next != smallest").isEmpty():
            return known


def committee_people(members: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """People across all rosters, although single digits of identity numbers are misread.

    ``members``: doc_key, party_name, no_kp, nama. Entries are one person if their identities
    are equal, or differ in one digit under the same name; this carries over. Entries whose
    identity hasn't twelve digits are left out.
    """
    entries = store(members.select(
        "doc_key", "party_name", F.regexp_replace("no_kp", "[^0-9]", "").alias("identity"), plain("nama").alias("name"),
    ).filter(F.length("identity") == IDENTITY_DIGITS).distinct())
    linked = smallest_linked(misread_identities(entries.select("identity", "name")), store)
    people = entries.join(linked, entries["identity"] == linked["node"], "left").withColumn("person", F.coalesce("smallest", "identity"))
    return people.groupBy("person").agg(
        F.count_distinct("identity").alias("n_identities"), F.array_sort(F.collect_set("party_name")).alias("parties"),
        F.count_distinct("party_name").alias("n_parties"), F.count_distinct("doc_key").alias("n_rosters"))

"""Hand-worked cases of saved state, large vocabularies, rankings and cell audits."""

from pyspark.sql import functions as F

from berkas.functions.ranking import global_rank
from berkas.operators import corpus, headers, rosters


def test_a_million_ranks_are_unique(spark):
    rows = spark.range(1_000_000).withColumn("t", F.pmod(F.xxhash64("id"), F.lit(1000))).withColumn("text", F.repeat(F.col("id").cast("string"), 5))
    ranked = global_rank(rows.repartition(16), [F.col("t").desc(), F.col("id")])
    n, least, most, distinct = ranked.agg(F.count("text"), F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert (n, least, most, distinct) == (1_000_000, 1, 1_000_000, 1_000_000)


def test_vocabulary_of_any_size(spark):
    aliases = spark.range(20_000).select(F.lit("first_hit").alias("profile"), F.concat(F.lit("f"), "id").alias("field"),
                                         F.format_string("alias%05d", "id").alias("alias"), F.col("id").cast("int").alias("priority"))
    found = headers.match_headers_first_hit(spark.createDataFrame([("ALIAS19999",), ("the alias00007",), ("none",)], "header string"), aliases)
    assert {r.header: r.field for r in found.collect()} == {"ALIAS19999": "f19999", "the alias00007": "f7", "none": None}


def test_year_folders(spark):
    folders = ["2014", "2015", " 2020 ", "02021", "20240115093000", "2" * 25, "lama", "2016 (1)", "", None]
    routes = spark.createDataFrame([(f"k{i}", "P", "kmc", y, "f.pdf") for i, y in enumerate(folders)], "doc_key string, party_name string, family string, year_directory string, filename string")
    assert {r.doc_key: r.year for r in corpus.filter_years(routes).collect()} == {"k1": 2015, "k2": 2020, "k3": 2021, "k4": None, "k5": None}


def test_later_members_win_in_any_input_order(spark):
    """Made-up members: the same person in two documents, at the same place in each."""
    rows = [("a.pdf", 1, "Ketua", "Ali", "1", None), ("b.pdf", 1, "Ahli", "Ali", "1", "05-1"), ("b.pdf", 0, "X", "Ali", "1", "05-2")]
    columns = "doc_key string, seq int, jawatan string, nama string, no_kp string, no_telefon string"
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, columns).withColumns({c: F.lit(None).cast("string") for c in ("alamat", "majikan", "jantina", "parti")})
        df = df.withColumns({"tahun": F.lit("2020"), "_order": F.struct("doc_key", "seq")})
        member, = rosters.upsert_members(df.limit(0), df).collect()
        assert (member.jawatan, member.no_telefon, member.n_sources) == ("Ahli", "05-1", 3)

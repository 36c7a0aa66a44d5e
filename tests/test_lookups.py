"""Names looked up in tables of any size: places in addresses, and headers by similarity."""

import random
import re
import string
from collections import Counter

from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from berkas import presets
from berkas.functions import similarity
from berkas.functions.regions import tag_region
from berkas.operators import gazetteer
from berkas.plans import branch_lists

WORDS = st.text(alphabet="abcde _.É", max_size=9)


def best_of_all_pairs(query, names, token_sort, least):
    if token_sort:
        query, names = similarity.token_sort_key(query), [(similarity.token_sort_key(t), f) for t, f in names]
    scores = [100 * similarity.ratio(query, t) if query and t else 0 for t, _ in names]
    scores = [float(round(s)) for s in scores] if token_sort else scores
    top = max(scores, default=0)
    return (names[scores.index(top)][1], top) if top >= least and top > 0 else (None, None)


@settings(max_examples=400, deadline=None)
@given(WORDS, st.lists(WORDS, max_size=8), st.booleans(), st.sampled_from([0.0, 50.0, 73.0, 75.0]))
def test_best_name_is_that_of_all_pairs(query, texts, token_sort, least):
    names = [(t, str(i)) for i, t in enumerate(texts)]
    assert similarity.Candidates(names, token_sort, least).best(query) == best_of_all_pairs(query, names, token_sort, least)


def test_few_names_are_compared():
    rng = random.Random(1)
    names = [("".join(rng.choices(string.ascii_lowercase, k=rng.randrange(5, 25))), "x") for _ in range(20_000)]
    candidates = similarity.Candidates(names, False, 73.0)
    for text, _ in names[:50]:
        assert candidates.best(text[1:] + "q")[1] >= 73
    assert candidates.compared < 50 * 1_000


def test_places_stand_between_words(spark):
    names = spark.createDataFrame([("kota baru", 1), ("baru", 2), ("kg. b", 3), ("(x)", 4)], "name string, n int")
    texts = ["Kota  BARU", "xkota baru", "kota baru2, Baru", "kg. baru/KG. B", "(x) a(x)", "a(x)b", "", None, "kota-baru"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, address string")
    got = Counter((r.id, r.n) for r in gazetteer.named_places(rows, "address", names).collect())
    assert got == Counter([(0, 1), (0, 2), (1, 2), (2, 2), (3, 2), (3, 3), (4, 4), (8, 2)])


def test_table_of_many_names_gives_the_regions_of_the_rule(spark):
    made_up = [(f"place {i} x", 10_000 + i, "none") for i in range(20_000)]
    names = spark.createDataFrame([(r.lower(), i, r) for i, r in enumerate(presets.REGIONS)] + made_up, "name string, priority int, region string")
    stored = spark.read.parquet(f"{data_dir('sf0.1')}/stored_branches.parquet").select("id", "alamat_cawangan")
    found = gazetteer.named_places(stored, "alamat_cawangan", names).groupBy("id").agg(F.min_by("region", "priority").alias("region"))
    rule = stored.select("id", tag_region("alamat_cawangan").alias("region")).filter("region IS NOT NULL")
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in rule.collect()} != set()


def test_suggested_regions(spark):
    root = data_dir("sf0.1")
    def plain(text):
        return re.sub(r"\s+", " ", text or "").strip().lower()

    regions = {}
    for r in spark.read.parquet(f"{root}/stored_branches.parquet").collect():
        found = {m[1] for part in plain(r.alamat_cawangan).split(",") if (m := re.fullmatch(r"[0-9]{5} ([^0-9]+)", part.strip()))}
        for place in found if (r.state or "").strip() else ():
            regions.setdefault(place, Counter())[r.state] += 1
    rows = branch_lists.branch_review_rows(spark, root).filter("state IS NULL").collect()
    want = set()
    for r in rows:
        text = plain(r.parsed_alamat_cawangan)
        named = [p for p in regions if re.search(rf"(?<![^\W_]){re.escape(p)}(?![^\W_])", text)]
        place = min(named, key=lambda p: (-len(p), p), default=None)
        if place:
            region, n = min(regions[place].items(), key=lambda x: (-x[1], x[0]))
            want.add((r.doc_key, r.page, r.bil, place, region, regions[place].total(), n / regions[place].total()))
        else:
            want.add((r.doc_key, r.page, r.bil, None, None, None, None))
    got = branch_lists.suggest_branch_regions(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows) and any(r.place for r in got)

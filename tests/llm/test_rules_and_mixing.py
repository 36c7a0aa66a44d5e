"""Quality rules and source mixing against plain versions of their definitions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from berkas.llm import mixing, quality_rules

SPACES = " \t\n\x0b\x0c\r"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def texts():
    rng = random.Random(3)
    out = [None, "", " \n\t", "a", "a b c a b c a", "x x x x", "𝒳 é #*$\n\n𝒳 é #*$\n \x0b\n", "  a b", "a " * 5000]
    for _ in range(150):
        out.append("".join(rng.choice(["a", "b", "cc", "é$"]) + rng.choice([" ", " ", "\n", "\t ", "\r\n"]) for _ in range(rng.randrange(90))))
    return out


def test_measures(spark):
    rows = [(i, t, "h", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules.judge_documents(docs).collect()}
    assert got == {i: measures(t) for i, t, *_ in rows}


@pytest.fixture(scope="module")
def hosts(spark):
    """Made-up hosts: one bad throughout, one good, one with a single bad document."""
    good = " ".join(f"word{i}" for i in range(60))
    rows = [("bad", "too short")] * 60 + [("bad", good)] + [("good", good)] * 200 + [("good", "short")] * 5 + [("new", "short"), ("new", good), (None, good), (None, None)]
    return spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")


def test_hosts_that_mostly_fail_are_dropped(hosts):
    kept = {r.doc_id for r in quality_rules.judge_documents(hosts).filter("kept").collect()}
    good = {r.doc_id: r.source for r in hosts.collect() if r.text and len(r.text) > 20}
    assert kept == {i for i, host in good.items() if host != "bad"}
    left = quality_rules.drop_low_quality(hosts)
    assert left.columns == hosts.columns and {r.doc_id for r in left.collect()} == kept


def test_rows_without_a_doc_id_of_their_own_are_judged(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(None, good, "h"), (None, "short", "h"), (None, None, None), (3, good, "h"), (3, "short", "h"), (4, good, "h")]
    left = quality_rules.drop_low_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, good), (3, good), (4, good)]


@pytest.mark.parametrize("noise", [
    " ".join(f"word{i}#$%" for i in range(80)),
    "\n".join([" ".join(f"word{i}" for i in range(80)), *["read more"] * 4]),
    " ".join(f"{i:02d}" for i in range(90)),
    " ".join(f"word{i:020d}" for i in range(90))])
def test_hosts_of_long_noise_are_dropped(spark, noise):
    """Made-up noise that passes the base rules: a host full of it goes, a single text stays."""
    good = " ".join(f"word{i}" for i in range(60))
    rows = [("noise", noise)] * 40 + [("good", good)] * 200 + [("good", noise)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(docs).collect()
    assert not any(r.base_failed for r in judged) and {r.doc_id for r in judged if r.kept} == set(range(40, 241))


def test_small_hosts_lean_towards_the_corpus(hosts):
    judged = quality_rules.with_measures(hosts)
    rates = {r.source: r for r in quality_rules.host_rates(judged, "source").collect()}
    assert rates["good"].failure_rate < rates["new"].failure_rate < rates["bad"].failure_rate < rates["bad"].failed / rates["bad"].n


def source_sizes():
    return {"big": 3000, "middle": 700, "small": 90, None: 200, "": 3}


def mixture(spark, block_docs=8):
    rows = [(i, s) for i, s in enumerate(s for s, n in source_sizes().items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("x"))
    return docs, mixing.mix_sources(docs, block_docs=block_docs)


def farthest_from_share(turns, share):
    """How many turns a source, served in the slots ``turns``, is ever ahead of its share or behind it."""
    return max(max(k + 1 - share * (slot + 1), share * slot - k) for k, slot in enumerate(sorted(turns)))


def test_every_source_stays_within_one_block(spark):
    _, mixed = mixture(spark)
    rows = mixed.collect()
    assert sorted(r.doc_id for r in rows) == list(range(sum(source_sizes().values())))
    assert len({(r.slot, r.place) for r in rows}) == len(rows)
    served = {}
    for r in rows:
        served.setdefault(r.source or "", set()).add(r.slot)
    sizes = {"big": 3000, "middle": 700, "small": 90, "": 203}
    whole = sum(n**0.5 for n in sizes.values())
    for source, n in sizes.items():
        # a turn is half a block
        assert len(served[source]) == -(-n // 4) and farthest_from_share(served[source], n**0.5 / whole) < 2
    last = min(max(slots) for slots in served.values())
    assert set(range(last)) <= set().union(*served.values())


def test_thousands_of_sources_keep_their_shares(spark):
    """5,000 sources between 1 and 2,500 documents, one of them with a third of all."""
    sizes = {f"s{i}": 1 + (i % 50) ** 2 for i in range(4999)} | {"hot": 2_000_000}
    sources = spark.createDataFrame(list(sizes.items()), "source string, n long")
    docs = sources.selectExpr("source", "explode(sequence(1, n)) doc_id")
    served = mixing.mix_sources(docs, block_docs=2).groupBy("source").agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    whole = sum(n**0.5 for n in sizes.values())
    share = F.sqrt("n") / whole
    ahead = F.array_max(F.transform("slots", lambda slot, k: F.greatest(k + 1 - share * (slot + 1), share * slot - k)))
    found = served.join(sources, "source").agg(F.max(ahead), F.count("*"), F.min(F.size("slots") == F.col("n"))).first()
    assert found[0] < 2 and found[1:] == (5000, True)


def test_tables_follow_the_mixture(spark):
    docs, mixed = mixture(spark)
    place = {r.doc_id: (r.slot, r.place) for r in mixed.collect()}
    ordered = mixing.in_mixed_order(docs)
    assert ordered.columns == docs.columns
    found = [place[r.doc_id] for r in ordered.collect()]
    assert len(found) == docs.count() and found == sorted(found)


def test_no_python_in_the_plans(spark, hosts):
    for df in (quality_rules.with_measures(hosts), mixing.paths_to_root(spark.createDataFrame([("a", 2), ("b", 3)], "source string, share long"))):
        assert not re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString())


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string, source string"
    empty = spark.createDataFrame([], schema)
    assert quality_rules.judge_documents(empty).count() == mixing.mix_sources(empty).count() == mixing.in_mixed_order(empty).count() == 0
    repeated = spark.createDataFrame([(1, "a", "s")] * 3 + [(None, None, None)] * 2, schema)
    assert quality_rules.judge_documents(repeated).count() == mixing.mix_sources(repeated).count() == mixing.in_mixed_order(repeated).count() == 5


def test_mixture_follows_given_weights(spark):
    """Each source stays within a block of its weight until it runs out; the others divide the rest."""
    sizes = {"a": 600, "b": 900, "c": 400, "d": 400}
    rows = [(i, name) for name, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    got = mixing.mix_sources(docs, block_docs=2, shares={"a": 0.5, "b": 0.3, "absent": 0.0}).collect()
    assert sorted((r.source, r.doc_id) for r in got) == sorted((name, i) for i, name in rows)
    slots = {name: {r.slot for r in got if r.source == name} for name in sizes}
    for name, weight in {"a": 0.5, "b": 0.3, "c": 0.1, "d": 0.1}.items():
        for end in range(1, 600):
            assert abs(sum(slot < end for slot in slots[name]) - weight * end) < 1

"""Quality rules judged by host: a host whose documents mostly fail is dropped as a whole.

Each document is held against rules on its words and lines. The base rules decide on the
document itself; the others, on symbols, word length and repeated lines, tell noisy hosts
from good ones but would drop single tables or poems. Failures of any are counted by host
and turned into rates that are shrunk towards the corpus, by a beta prior fitted to the
hosts themselves, so a host with few documents is not condemned by one bad page. The
verdicts then go back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.llm.scratch import Scratch

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
# Largest share of words, in percent, that lie in repeated three-word windows.
REPEATED_PERCENT = 50
# Rules that count for the host only: the most symbols for 100 characters in words, the
# bounds of the mean word length, and the largest share of repeated lines in percent.
SYMBOL_PERCENT = 2
MEAN_WORD_CHARS = 3, 10
REPEATED_LINES_PERCENT = 30
# A host is dropped when so large a share of its documents is expected to fail.
HOST_FAILURE_RATE = 0.75
# The prior weighs as much as so many documents at least, however much the hosts differ,
# and at most, even when all are alike.
MIN_PRIOR_DOCS, MAX_PRIOR_DOCS = 2.0, 1e6


def rule_measures(text: Column) -> dict[str, Column]:
    """The measures of one text, NULL counting as empty.

    n_words, word_chars (code points in words), n_symbols, n_lines (with a word), n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words in three-word windows that occur
    twice or more; windows are compared by 64-bit hashes).
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "words": words,
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def windows_of(words: Column) -> Column:
    """A hash of each window of three words."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def words_in_repeats(windows: Column) -> Column:
    """How many words lie in windows that occur more than once.

    Equal windows are neighbours once sorted, so one pass finds the starts that repeat;
    each start then adds the words that the next start does not cover.
    """
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda w, k: (F.get(ordered, k - 1)["h"] == w["h"]) | (F.get(ordered, k + 1)["h"] == w["h"]))
        return F.array_sort(F.transform(repeated, lambda w: w["i"]))

    def covered(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(found, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    # one-element arrays hold a value that several expressions read, so it is made once
    found = F.flatten(F.transform(F.array(ordered), starts))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(found)).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the rule measures of each text, ``base_failed``, and ``failed`` by any rule."""
    measures = rule_measures(F.col("text"))
    out = docs.withColumns({f"_{k}": v for k, v in measures.items()})
    out = out.withColumn("_windows", windows_of(F.col("_words")))
    out = out.withColumn("_n_repeat_words", words_in_repeats(F.col("_windows"))).drop("_words", "_windows")
    failed = (F.col("_n_words") < MIN_WORDS) | (100 * F.col("_n_repeat_words") > REPEATED_PERCENT * F.col("_n_words"))
    shortest, longest = MEAN_WORD_CHARS
    noisy = (100 * F.col("_n_symbols") > SYMBOL_PERCENT * F.col("_word_chars")) | (100 * F.col("_n_dup_lines") > REPEATED_LINES_PERCENT * F.col("_n_lines"))
    odd_words = ~F.col("_word_chars").between(shortest * F.col("_n_words"), longest * F.col("_n_words"))
    return out.withColumn("_base_failed", failed).withColumn("_failed", failed | noisy | odd_words)


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by a beta prior.

    The prior's mean is the corpus rate, its weight follows from how much the hosts'
    rates differ (method of moments); equal hosts share the corpus rate.
    """
    hosts = judged.filter(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("n"), F.count_if("_failed").alias("failed"))
    rate = F.col("failed") / F.col("n")
    n, failed, squares, second, count = hosts.agg(F.sum("n"), F.sum("failed"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("n") * rate * rate), F.count("*")).first()
    if not n:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = failed / n
    # the rates' variance between hosts is what chance alone does not explain
    chance = mean * (1 - mean)
    between = (second / n - mean * mean - chance * (count - 1) / n) / max(1 - squares / n / n, 1e-9)
    weight = max(chance / between - 1, MIN_PRIOR_DOCS) if between > chance / MAX_PRIOR_DOCS else MAX_PRIOR_DOCS
    return hosts.withColumn("failure_rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def row_verdicts(docs: DataFrame, host: str) -> DataFrame:
    """``judge_documents`` with ``text_key``, which names a row's text and host where its doc_id can't."""
    with Scratch(docs.sparkSession) as scratch:
        rows = docs.select("doc_id", "text", F.col(host).alias("_host"), text_key(F.col("text"), F.col(host)).alias("text_key"))
        judged = scratch.save(with_measures(rows).drop("text"), "measures")
        bad = host_rates(judged, "_host").filter(F.col("failure_rate") >= HOST_FAILURE_RATE).select("_host", F.lit(True).alias("_bad"))
        found = judged.join(scratch.save(bad, "hosts"), "_host", "left")
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
        kept = ~F.col("_base_failed") & F.col("_bad").isNull()
        return scratch.keep(found.select("doc_id", *(F.col(f"_{c}").alias(c) for c in names), kept.alias("kept"), "text_key"))


def text_key(text: Column, host: Column) -> Column:
    return F.xxhash64(text, F.lit("of"), host)


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row of ``docs`` (doc_id, text, host): the measures, base_failed and kept.

    A document is kept when it passes the base rules and its host is not dropped, which
    depends on all rules. A document without a host is judged on its own; a NULL text is
    empty and fails.
    """
    return row_verdicts(docs, host).drop("text_key")


def drop_low_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their columns.

    Each row is judged by its own text, also without a doc_id or with that of another row.
    """
    dropped = row_verdicts(docs, host).filter("NOT kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(dropped["_id"]) & (text_key(docs["text"], docs[host]) == dropped["_key"])
    return docs.join(dropped, same, "left_anti")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule measures and verdict of every document, by its source."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Roster header matching: scanned header text -> canonical member field.

Three profiles share the alias vocabulary table (``header_aliases``):

* ``fuzzy`` (committee rosters): exact alias, then the longest containment either way,
  then the best ``difflib`` ratio of at least 73;
* ``token_sort`` (cell audit): employer words, exact alias or field name, first alias
  contained in the header (95), then the best word-order-blind score of at least 75;
* ``first_hit`` (tagged text): employer words, then the first alias the header
  contains or equals.

Matching runs over the *distinct* header texts only. The vocabulary of a profile is
folded into the expressions as ordered constant arrays, so exact and
containment tiers are plain array expressions in the JVM with no join; only the last,
fuzzy tier calls Python, and only for headers the cheaper tiers left unresolved.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berkas import presets
from berkas.functions import similarity as S
from berkas.functions import text as tx

# Characters kept when a header or alias is reduced for the fuzzy profile.
_REDUCE = r"(?U)[^a-zA-Z0-9\s\x{1c}-\x{1f}]"


def reduce_text(c) -> F.Column:
    return F.regexp_replace(tx.col(c), _REDUCE, "")


class Alias(NamedTuple):
    priority: int
    field: str
    alias: str
    reduced: str


def alias_vocabulary(aliases: DataFrame, profile: str) -> list[Alias]:
    """The aliases of ``profile`` in priority order, with the form the fuzzy profile compares.

    The vocabulary is configuration, not data: it is fetched once and folded into the
    matching expressions as one constant, so matching needs no join at all.
    """
    rows = (
        aliases.filter(F.col("profile") == profile)
        .dropDuplicates(["profile", "field", "alias"])
        .select("priority", "field", "alias", reduce_text(F.lower("alias")))
        .collect()
    )
    return sorted(Alias(*r) for r in rows)


def first_priorities(vocab: list[Alias]) -> dict[str, int]:
    """Each field's first priority, in field order."""
    firsts: dict[str, int] = {}
    for entry in vocab:
        firsts.setdefault(entry.field, entry.priority)
    return dict(sorted(firsts.items(), key=lambda x: x[1]))


def _with_vocabulary(headers: DataFrame, vocab: list[Alias]) -> DataFrame:
    """Adds ``_entries`` (the aliases in priority order) and ``_fields``
    (struct first_priority, field in field order) as literal arrays."""
    firsts = first_priorities(vocab)
    # one JSON constant each: an expression per alias would make the plan grow with them
    entries = F.from_json(F.lit(json.dumps([entry._asdict() for entry in vocab])),
                          "array<struct<priority:int,field:string,alias:string,reduced:string>>")
    fields = F.from_json(F.lit(json.dumps([{"first_priority": p, "field": f} for f, p in firsts.items()])),
                         "array<struct<first_priority:int,field:string>>")
    return headers.withColumns({"_entries": entries, "_fields": fields})


def distinct_headers(df: DataFrame, col: str = "content") -> DataFrame:
    return df.select(F.col(col).alias("header")).filter(F.col("header").isNotNull()).distinct()


def match_headers_fuzzy(headers: DataFrame, aliases: DataFrame, min_score: float = presets.HEADER_FUZZY_MIN) -> DataFrame:
    """``header, field, score, tier`` for every distinct header (field NULL when none)."""
    vocab = alias_vocabulary(aliases, "fuzzy")
    v = _with_vocabulary(headers, vocab)
    h = F.lower(tx.strip("header"))
    v = v.withColumns({"_h": h, "_n": reduce_text(h)})
    exact = F.get(
        F.filter("_entries", lambda e: (e["alias"] == F.col("_h")) | (e["alias"] == F.col("_n"))), 0
    )["field"]

    def overlap(e):
        a, n = e["reduced"], F.col("_n")
        both = (F.length(a) > 0) & (F.length(n) > 0)
        return (
            F.when(both & n.contains(a), F.length(a))
            .when(both & a.contains(n), F.length(n))
            .otherwise(F.lit(0))
        )

    best_overlap = F.aggregate(
        "_entries",
        F.struct(F.lit(0).alias("len"), F.lit(None).cast("string").alias("field")),
        lambda acc, e: F.when(
            overlap(e) > acc["len"], F.struct(overlap(e).alias("len"), e["field"].alias("field"))
        ).otherwise(acc),
    )["field"]
    v = v.withColumns({"_exact": exact, "_contain": best_overlap})
    nonempty = F.col("_h") != ""
    tiered = v.select(
        "header", "_n",
        F.when(nonempty & F.col("_exact").isNotNull(), F.struct(F.col("_exact").alias("field"), F.lit(1).alias("tier")))
        .when(nonempty & F.col("_contain").isNotNull(), F.struct(F.col("_contain").alias("field"), F.lit(2).alias("tier")))
        .alias("_hit"),
        nonempty.alias("_nonempty"),
    )
    resolved = tiered.filter(F.col("_hit").isNotNull()).select(
        "header", F.col("_hit.field").alias("field"), F.lit(100.0).alias("score"), F.col("_hit.tier").alias("tier")
    )
    pending = tiered.filter(F.col("_hit").isNull())
    fuzzy = pending.select(
        "header", "_nonempty",
        S.best_match("_n", [(entry.alias.lower(), entry.field) for entry in vocab], token_sort=False, least=min_score).alias("_best"),
    )
    ok = F.col("_nonempty") & (F.col("_best.score") >= min_score)
    fuzzy = fuzzy.select(
        "header",
        F.when(ok, F.col("_best.field")).alias("field"),
        F.when(ok, F.col("_best.score")).alias("score"),
        F.when(ok, F.lit(3)).alias("tier"),
    )
    return resolved.unionByName(fuzzy).select(
        "header", "field", F.col("score").cast("double"), F.col("tier").cast("int")
    )


def token_sort_clean(c) -> F.Column:
    """Lower-cased header with whitespace runs made one space, trimmed."""
    return F.lower(tx.collapse_ws(c))


def match_headers_token_sort(headers: DataFrame, aliases: DataFrame, min_score: float = presets.HEADER_TOKEN_SORT_MIN) -> DataFrame:
    """``header, field, score`` under the cell-audit precedence (field NULL when none)."""
    vocab = alias_vocabulary(aliases, "token_sort")
    v = _with_vocabulary(headers, vocab).withColumn("_c", token_sort_clean(F.coalesce("header", F.lit(""))))
    c = F.col("_c")
    employer = F.exists(F.array(*[F.lit(w) for w in presets.EMPLOYER_WORDS]), lambda w: c.contains(w))
    exact_alias = F.get(F.filter("_entries", lambda e: e["alias"] == c), 0)["field"]
    exact_field = F.get(F.filter("_fields", lambda f: F.lower(f["field"]) == c), 0)["field"]
    contained = F.get(F.filter("_entries", lambda e: c.contains(F.lower(e["alias"]))), 0)["field"]
    v = v.withColumns({"_x1": exact_alias, "_x2": exact_field, "_in": contained})
    # exact hits take the earlier field in priority order
    first_exact = F.get(
        F.filter("_fields", lambda f: (f["field"] == F.col("_x1")) | (f["field"] == F.col("_x2"))), 0
    )["field"]
    nonempty = c != ""
    hit = (
        F.when(~nonempty, F.lit(None))
        .when(employer, F.struct(F.lit("MAJIKAN").alias("field"), F.lit(100.0).alias("score")))
        .when(first_exact.isNotNull(), F.struct(first_exact.alias("field"), F.lit(100.0).alias("score")))
        .when(F.col("_in").isNotNull(), F.struct(F.col("_in").alias("field"), F.lit(95.0).alias("score")))
    )
    tiered = v.select("header", "_c", nonempty.alias("_nonempty"), hit.alias("_hit"))
    resolved = tiered.filter(F.col("_hit").isNotNull()).select(
        "header", F.col("_hit.field").alias("field"), F.col("_hit.score").alias("score")
    )
    pending = tiered.filter(F.col("_hit").isNull())
    # candidates in the matcher's order: each field's own name, then its aliases
    names = [(text, field) for field in first_priorities(vocab) for text in [field.lower(), *(entry.alias for entry in vocab if entry.field == field)]]
    fuzzy = pending.select("header", "_nonempty", S.best_match("_c", names, token_sort=True, least=min_score).alias("_best"))
    ok = F.col("_nonempty") & (F.col("_best.score") >= min_score)
    fuzzy = fuzzy.select(
        "header", F.when(ok, F.col("_best.field")).alias("field"), F.when(ok, F.col("_best.score")).alias("score")
    )
    return resolved.unionByName(fuzzy).select("header", "field", F.col("score").cast("double"))


def match_headers_first_hit(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """``header, field``: employer words, else the first alias equal to or inside the header."""
    v = _with_vocabulary(headers, alias_vocabulary(aliases, "first_hit"))
    u = F.upper(F.coalesce("header", F.lit("")))
    employer = F.exists(F.array(*[F.lit(w.upper()) for w in presets.EMPLOYER_WORDS]), lambda w: u.contains(w))
    first = F.get(F.filter("_entries", lambda e: u.contains(F.upper(e["alias"]))), 0)["field"]
    return v.select("header", F.when(employer, F.lit("employer")).otherwise(first).alias("field"))

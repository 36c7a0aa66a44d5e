"""What changed in a party's constitution from one filing to the next, line by line."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berkas.functions import text as tx
from berkas.operators.parties import folder_year

# lines are compared in Python workers, which need no installed copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGES = "n_kept bigint, added array<string>, removed array<string>"


def changed_lines(old: list[str], new: list[str]) -> tuple[int, list[str], list[str]]:
    """Lines in a longest common subsequence, and the other lines of ``new`` and ``old``.

    A row of the usual table of subsequence lengths grows by 0 or 1 from column to column.
    It is kept as one whole number with a bit per column, set where the length stays.
    """
    start, most = 0, min(len(old), len(new))
    while start < most and old[start] == new[start]:
        start += 1
    end = 0
    while end < most - start and old[-1 - end] == new[-1 - end]:
        end += 1
    a, b = old[start : len(old) - end], new[start : len(new) - end]
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        row, equal = rows[-1], places.get(line, 0)
        rows.append(((row + (row & equal)) | (row & ~equal)) & full)
    i, j, kept, added, removed = len(a), len(b), start + end, [], []
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j, kept = i - 1, j - 1, kept + 1
        elif rows[i] >> (j - 1) & 1:
            j -= 1
            added.append(b[j])
        else:
            i -= 1
            removed.append(a[i])
    return kept, b[:j] + added[::-1], a[:i] + removed[::-1]


def lines(text: str) -> Column:
    """The lines of a text with single spaces, without empty ones."""
    return F.filter(F.transform(F.split(text, "\n"), tx.collapse_ws), lambda line: line != "")


def constitution_changes(texts: DataFrame) -> DataFrame:
    """Each constitution against the party's one before it, by year and key.

    ``texts``: doc_key, party_name, year_directory, text. A party's first constitution is
    compared with an empty text; those without a year come before all others.
    """
    @F.pandas_udf(CHANGES)
    def compare(old: pd.Series, new: pd.Series) -> pd.DataFrame:
        found = [changed_lines([] if a is None else list(a), list(b)) for a, b in zip(old, new)]
        return pd.DataFrame(found, columns=["n_kept", "added", "removed"])

    # the order needs only keys, so no text is sorted with all others of its party
    filed = Window.partitionBy("party_name").orderBy(F.coalesce(folder_year("year_directory"), F.lit(-1)), "doc_key")
    order = texts.select("doc_key", "party_name", "year_directory").withColumn("previous_key", F.lag("doc_key").over(filed)).drop("year_directory")
    bodies = texts.select("doc_key", lines(F.coalesce("text", F.lit(""))).alias("new"))
    earlier = bodies.select(F.col("doc_key").alias("previous_key"), F.col("new").alias("old"))
    pairs = order.join(bodies, "doc_key").join(earlier, "previous_key", "left")
    found = pairs.select("doc_key", "party_name", "previous_key", compare("old", "new").alias("c"))
    return found.select(
        "doc_key", "party_name", "previous_key", "c.n_kept", F.size("c.added").cast("long").alias("n_added"),
        F.size("c.removed").cast("long").alias("n_removed"), "c.added", "c.removed")

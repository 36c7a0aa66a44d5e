"""String similarity for header matching.

Spark has no Ratcliff/Obershelp ratio, so the last matching tier calls Python's
``difflib`` in an Arrow-batched pandas UDF. It only ever sees *distinct, unresolved*
header texts, and compares each with the few names that share enough characters with it.
"""

from __future__ import annotations

import difflib
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# The scorers run in Python workers: ship this small module with the UDF by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_ALNUM = re.compile(r"[\W_]+", re.UNICODE)
MATCH_TYPE = T.StructType([T.StructField("field", T.StringType()), T.StructField("score", T.DoubleType())])


def ratio(a: str, b: str) -> float:
    """Ratcliff/Obershelp similarity of ``a`` against ``b`` (argument order matters)."""
    return difflib.SequenceMatcher(None, a, b).ratio()


def token_sort_key(s: str) -> str:
    """Lower-cased alphanumeric tokens, sorted and joined by one space."""
    return " ".join(sorted(_NON_ALNUM.sub(" ", (s or "").lower()).split()))


class Candidates:
    """Names to match against, with the counts of their characters.

    Two texts can match in no more characters than they share, which bounds their score.
    Only names whose bound reaches ``least`` are compared at all, the most promising first,
    until no bound can beat the best score; the result is that of comparing every pair.
    """

    def __init__(self, names: list[tuple[str, str]], token_sort: bool, least: float):
        self.token_sort, self.least = token_sort, least
        self.labels = [label for _, label in names]
        self.texts = [token_sort_key(text) if token_sort else text for text, _ in names]
        self.letters = {c: i for i, c in enumerate(sorted(set("".join(self.texts))))}
        self.counts = np.array([self.count(t) for t in self.texts], np.int16).reshape(len(names), len(self.letters))
        self.lengths = np.array([len(t) for t in self.texts])
        self.compared = 0

    def count(self, text: str) -> np.ndarray:
        return np.bincount([self.letters[c] for c in text if c in self.letters], minlength=len(self.letters))

    def points(self, ratio: float) -> float:
        return float(round(100 * ratio)) if self.token_sort else 100.0 * ratio

    def best(self, query: str | None) -> tuple[str | None, float | None]:
        """Label and score of the best name, the first one on ties; (None, None) below ``least``."""
        text = token_sort_key(query) if self.token_sort else query
        if not text or not self.labels:
            return None, None
        count = self.count(text)
        own = np.flatnonzero(count)
        shared = np.minimum(self.counts[:, own], count[own]).sum(1)
        bounds = 2.0 * shared / (self.lengths + len(text))
        able = np.flatnonzero(100 * bounds >= self.least - 0.5)
        best = (0.0, 0)
        for i in able[np.argsort(-bounds[able], kind="stable")].tolist():
            if self.points(bounds[i]) < max(best[0], self.least):
                break
            self.compared += 1
            best = max(best, (self.points(ratio(text, self.texts[i])), -i))
        return (self.labels[-best[1]], best[0]) if best[0] >= self.least and best[0] > 0 else (None, None)


def best_match(query: str, names: list[tuple[str, str]], token_sort: bool, least: float) -> Column:
    """struct(field, score) of the best of ``names`` (text, label) for ``query``, if it has ``least`` points.

    Points are the ``difflib`` ratio times 100, with ``token_sort`` blind to word order and rounded.
    """

    @pandas_udf(MATCH_TYPE)
    def best(queries: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        candidates = Candidates(names, token_sort, least)
        for batch in queries:
            yield pd.DataFrame([candidates.best(q) for q in batch], columns=["field", "score"])

    return best(F.col(query))

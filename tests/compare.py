"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "object_keys", "ocr_responses", "party_registry", "processed_files", "dead_letters", "review_decisions",
    "tagged_texts", "stored_branches", "flagged_branches", "reprocessing_queue", "header_aliases", "form_questions",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (3, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (5, v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat())
    if isinstance(v, bool):
        return (6, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (7, str(v))


def spark_rows(df, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


def diff(df, con, sql, columns=None, show: int = 5) -> str:
    """'' when both sides hold the same rows, else a short report of the differences."""
    columns = columns or df.columns
    a, b = spark_rows(df, columns), duck_rows(con, sql, columns)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return f"spark={len(a)} duckdb={len(b)}\nonly spark: {only_a}\nonly duckdb: {only_b}"

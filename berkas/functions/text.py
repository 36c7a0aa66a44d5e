"""String column expressions shared by the operators.

Whitespace follows Unicode, as the filings mix tabs, no-break spaces and padding:
``(?U)`` makes Java's ``\\s``, ``\\d``, ``\\w`` and ``\\b`` Unicode-aware, and the
information separators U+001C to U+001F count as whitespace too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x{1c}-\x{1f}]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(col(c), rf"(?U)^{WS}+|{WS}+$", "")


def collapse_ws(c) -> Column:
    """Trim, then make every run of Unicode whitespace one space."""
    return F.regexp_replace(strip(c), rf"(?U){WS}+", " ")


def count_char(c, ch: str) -> Column:
    c = col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def is_empty(c) -> Column:
    """NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def regex_group(c, pattern: str, group: int) -> Column:
    """A capture group, NULL when the pattern does not match (not ``''``)."""
    c = col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def segments(c) -> Column:
    return F.split(col(c), "/", -1)


def segment(c, i: int) -> Column:
    """1-based segment ``i`` of a ``/``-separated key, NULL when absent."""
    return F.get(segments(c), i - 1)


def last_segment(c) -> Column:
    return F.element_at(segments(c), -1)


def is_pdf_key(c) -> Column:
    c = col(c)
    return (~c.endswith("/")) & F.lower(last_segment(c)).endswith(".pdf")


def java_pattern(pattern: str) -> str:
    """A Python ``re`` pattern for Java's engine with the same whitespace class.

    Java's Unicode ``\\s`` leaves out the separators U+001C to U+001F that Python's
    ``\\s`` includes; each ``\\s`` becomes the wider class (nested classes are
    allowed inside a Java character class).
    """
    return pattern.replace(r"\s", WS)

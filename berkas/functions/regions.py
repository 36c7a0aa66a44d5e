"""Region tagging of free-text Malaysian addresses."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from berkas import presets
from berkas.functions import text as tx


def region_pattern(region: str) -> str:
    return r"(?U)\b" + re.escape(region.lower()) + r"\b"


def tag_region(address, regions: list[str] = presets.REGIONS) -> Column:
    """The first region, in priority order, named as a whole word anywhere in the address.

    Case-blind; shown as listed. NULL for a NULL or empty address or when none matches.
    A ``CASE`` chain keeps the lookup inside generated code; the list is a fixed
    vocabulary of sixteen names.
    """
    low = F.lower(tx.col(address))
    expr = None
    for region in regions:
        hit = low.rlike(region_pattern(region))
        expr = F.when(hit, F.lit(region)) if expr is None else expr.when(hit, F.lit(region))
    return F.when(tx.is_empty(address), F.lit(None).cast("string")).otherwise(expr)

"""Key inventories built from a real folder tree instead of a storage listing table.

``list_objects`` lists every file below a root with Spark's ``binaryFile`` source
(recursively, without reading file contents) and returns the same shape as the
``object_keys`` table, keys relative to the root. Folder markers do not exist in a file
system listing, so empty folders are not visible here; pass the storage listing where
they matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_objects(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``object_key, size_bytes, last_modified, etag`` for every file below ``root``.

    The ``path`` column of ``binaryFile`` is a plain path (not percent-encoded), so keys
    keep spaces, ``+`` and ``%`` as they are.

    ``pattern`` is an optional file-name glob, e.g. ``*.[pP][dD][fF]`` for scanned PDFs.
    The ``etag`` is left NULL: a checksum would need the file contents.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root).select("path", "length", "modificationTime")
    base = F.regexp_replace(F.lit(root.rstrip("/") + "/"), r"^file:/*", "/")
    path = F.regexp_replace(F.col("path"), r"^file:/*", "/")
    key = F.when(F.startswith(path, base), F.substr(path, F.length(base) + 1)).otherwise(path)
    return files.select(
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.lit(None).cast("string").alias("etag"),
    )

"""One file per document, written from the executors.

Spark's text writer ends every value with a line separator, so a document's text would
not round-trip exactly. Instead each task writes the documents of its partition through
Arrow's filesystem layer (local, HDFS or object stores alike) to ``<base>/<doc_key>.txt``,
mirroring the storage key. A retried task rewrites the same bytes, so the write is
idempotent and survives lost executors.
"""

from __future__ import annotations

import sys

import pandas as pd
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run this module's writer without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WRITTEN = "doc_key string, path string, n_chars bigint, n_bytes bigint"


def text_path(base: str, doc_key: str) -> str:
    return f"{base.rstrip('/')}/{doc_key}.txt"


def filesystem(base: str):
    """(filesystem, path) for a Hadoop-style path or URI; ``file:`` paths are local."""
    if base.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + base[len("file:"):].lstrip("/")
    if "://" in base:
        return pafs.FileSystem.from_uri(base)
    return pafs.LocalFileSystem(), base


def _writer(base: str):
    def write(batches):
        fs, root = filesystem(base)
        for pdf in batches:
            out = []
            for key, text in zip(pdf["doc_key"], pdf["text"]):
                data = (text or "").encode("utf-8")
                target = text_path(root, key)
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(target) as stream:
                    stream.write(data)
                out.append((key, text_path(base, key), len(text or ""), len(data)))
            yield pd.DataFrame(out, columns=["doc_key", "path", "n_chars", "n_bytes"])

    return write


def write_texts(docs: DataFrame, base: str) -> DataFrame:
    """Write ``text`` of every ``doc_key`` as UTF-8 (no byte-order mark); returns what was
    written. Lazy: the files are written when the result is computed."""
    return docs.select("doc_key", "text").repartition(F.col("doc_key")).mapInPandas(_writer(base), WRITTEN)

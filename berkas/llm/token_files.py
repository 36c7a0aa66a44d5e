"""Token ids of a corpus in compact binary form: bit-plane shuffled chunks with an index.

The documents' ids, in ascending ``doc_id`` order, form one long sequence. It is stored
in chunks of whole documents. A chunk's ids are cut into blocks of a fixed size; each
block is transposed into bit or byte planes, so that the rarely set high bits lie
together, and each plane is compressed with zstandard.

Layout below the target folder:

- ``chunks``: one Parquet row per chunk: ``part`` and ``chunk`` (its place), ``doc_ids``
  and ``lengths`` of its documents, ``plane_sizes`` (compressed bytes of each plane, block
  by block: the chunk index) and ``planes`` (those bytes);
- ``parts``: per part, ``start``, the number of ids before it.

Parquet is only the container: it lets Spark commit whole files on any file system, and
lets readers skip chunks by their ``doc_ids``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berkas.llm.scratch import Scratch
from berkas.llm.tokenizing import read_tokenizer, text_encoder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000

CHUNKS = "part int, chunk int, doc_ids array<bigint>, lengths array<bigint>, plane_sizes array<int>, planes binary"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The planes of one block: 32 of single bits, or 4 of bytes."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [plane.tobytes() for plane in octets.T]
    return [plane.tobytes() for plane in np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of one block; the inverse of ``to_planes``."""
    stacked = np.frombuffer(b"".join(planes), dtype=np.uint8).reshape(len(planes), -1)
    if len(planes) == 32:
        stacked = np.packbits(np.unpackbits(stacked, axis=1, count=n).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(stacked.T).view("<u4").ravel()


def pack_ids(ids: np.ndarray, bits: bool = False) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks, and the size of each."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    planes = [compress(p) for i in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[i : i + BLOCK_IDS], bits)]
    return b"".join(planes), [len(p) for p in planes]


def unpack_ids(data: bytes, sizes: list[int], n: int) -> np.ndarray:
    """The ``n`` ids of a chunk; the inverse of ``pack_ids``."""
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum([0, *sizes])
    planes = [decompress(data[a:b]) for a, b in zip(ends, ends[1:])]
    blocks = -(-n // BLOCK_IDS)
    each = len(planes) // max(blocks, 1)
    out = [from_planes(planes[b * each : (b + 1) * each], min(BLOCK_IDS, n - b * BLOCK_IDS)) for b in range(blocks)]
    return np.concatenate(out) if out else np.empty(0, "<u4")


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int = END_ID, bits: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids below ``path``, a new folder.

    ``end_id`` follows each document. A NULL text gives only that id; rows without a
    doc_id come first, repeated rows follow each other.
    """
    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(definition), np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def chunk():
            data, sizes = pack_ids(np.frombuffer(b"".join(ids), "<u4"), bits)
            row = [part], [number], [doc_ids], [[len(x) // 4 for x in ids]], [sizes], [data]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, schema.types)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield chunk()

    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")
    stored = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    ids = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    sizes = stored.groupBy("part").agg(F.sum(ids).alias("n"))
    # one row per part: few enough for one task, however large the corpus
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, ``start`` (ids before it in the corpus) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["lengths"]])
                raw = unpack_ids(row["planes"], row["plane_sizes"], int(ends[-1])).tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()), pa.array([row["chunk"]] * len(row["doc_ids"]), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1], pa.int64()),
                    pa.array([raw[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], names=["part", "chunk", "doc_id", "inside", "ids"])

    stored = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    ids = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    before = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("part", "chunk", ids.alias("n")).join(spark.read.schema("part int, start bigint").parquet(f"{path}/parts"), "part")
    starts = starts.select("part", "chunk", (F.col("start") + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("start"))
    found = stored.mapInArrow(documents, "part int, chunk int, doc_id bigint, inside bigint, ids binary")
    return found.join(starts, ["part", "chunk"]).select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "ids")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids and list each document's place and checksum as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = read_tokenizer(spark, f"{folder}/{TOKENIZER}")
    with Scratch(spark) as scratch:
        path = f"{scratch.folder}/tokens"
        write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, definition)
        back = read_tokens(spark, path)
        return scratch.keep(back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))

"""Packing of documents into training sequences of a fixed token length.

Documents are packed partition by partition with best-fit decreasing. A lower bound from
dual feasible functions certifies a partition whose sequences cannot be fewer. Partitions
with a gap to their bound put the contents of their unfilled sequences into a common
exchange, the others those of their emptiest one. These documents are dealt anew over fewer
partitions and packed again.

Documents that have a place in an order, such as that of a mixture, are packed with their
neighbours in it, and the sequences are numbered along it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.functions.ranking import global_rank
from berkas.llm.scratch import Scratch
from berkas.llm.tokenizing import read_tokenizer, text_encoder

TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048

# Pieces that one task packs at once.
TASK_PIECES = 20_000
# Ordered pieces share sequences only within so many neighbours.
STRETCH_PIECES = 1_000
BATCH_TEXTS = 500

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, place bigint"
PACKED = f"{PIECES}, sequence_id bigint, offset bigint, settled boolean"
PACKED_NAMES = [c.split()[0] for c in PACKED.split(", ")]


def cut_documents(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, order: str | None = None) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, as pieces of at most ``size`` tokens.

    ``place`` is the document's value in the column ``order``, or NULL without one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_TEXTS):
                some = batch.slice(i, BATCH_TEXTS)
                rows = []
                for doc_id, text, place in zip(some.column(0).to_pylist(), some.column(1), some.column(2).to_pylist()):
                    ids = encode(text.as_py()) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), place))
                types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "place"])

    place = (F.col(order) if order else F.lit(None)).cast("bigint")
    return docs.select("doc_id", "text", place.alias("place")).mapInArrow(cut, PIECES)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length: longest first, each into the fullest bin that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]  # by free space
    spaces, made = 0, 0  # bit i of spaces: some bin has i free
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        if fitting := spaces >> need:
            free = need + (fitting & -fitting).bit_length() - 1
            at = open_bins[free].pop()
            if not open_bins[free]:
                spaces ^= 1 << free
        else:
            free, at, made = size, made, made + 1
        bins[i], offsets[i] = at, size - free
        if free > need:
            open_bins[free - need].append(at)
            spaces |= 1 << (free - need)
    return bins, offsets


def least_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the bins, by the dual feasible functions of all thresholds.

    For a threshold t up to half of ``size``, lengths above ``size - t`` count as a whole
    bin and lengths below t as nothing; the sum of a valid packing's bin stays at most one.
    """
    if not len(lengths):
        return 0
    number = np.bincount(lengths, minlength=size + 1)
    above, weight = np.cumsum(number[::-1])[::-1], np.concatenate([[0], np.cumsum(number * np.arange(size + 1))])
    t = np.arange(0, size // 2 + 1)
    whole = np.where(t > 0, above[np.minimum(size - t + 1, size)], 0)
    middle = weight[size - t + 1] - weight[t]
    return int(np.max(whole + -(-middle // size)))


def pack_partitions(pieces: DataFrame, parts: int, turn: int, size: int, ordered: bool = False) -> DataFrame:
    """``pieces`` dealt over ``parts`` partitions and packed there.

    ``settled`` tells which sequences stay: those without any room left, and all but the
    emptiest of a certified partition. ``ordered`` pieces are dealt and packed in stretches by place.
    """

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if ordered:
            group = group.sort_values(["place", "piece"])
        lengths = group["length"].to_numpy()
        bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
        step = STRETCH_PIECES if ordered else len(lengths)
        for i in range(0, len(lengths), step):
            found, offsets[i : i + step] = best_fit_decreasing(lengths[i : i + step], size)
            bins[i : i + step] = found + made
            made += int(found.max()) + 1
        filled = np.bincount(bins, weights=lengths)
        settled = np.full(len(filled), len(filled) == least_bins(lengths, size))
        settled[filled.argmin()] = False
        settled = (settled | (filled == size))[bins]
        return group.assign(sequence_id=(turn << 56) + (key[0] << 24) + bins, offset=offsets, settled=settled)[PACKED_NAMES]

    if ordered:
        dealt = pieces.repartitionByRange(parts, "place", "piece").withColumn("part", F.spark_partition_id().cast("bigint"))
    else:
        # by a hash, so that the pieces of a document and of a length spread evenly
        dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32", F.lit(turn)), F.lit(parts)))
    return dealt.groupBy("part").applyInPandas(pack, PACKED)


def numbered_in_order(packed: DataFrame) -> DataFrame:
    """``packed`` with sequences numbered by the place of one piece of each, drawn by a hash.

    Their first pieces would put sequences of many short documents before the others.
    """
    drawn = F.min_by(F.struct("place", "piece"), F.xxhash64("doc_id", "piece", "place"))
    ranked = global_rank(packed.groupBy("sequence_id").agg(drawn.alias("at")), ["at", "sequence_id"], "number", start=0)
    return packed.join(ranked.select("sequence_id", "number"), "sequence_id").withColumn("sequence_id", F.col("number")).drop("number")


def pack_pieces(pieces: DataFrame, scratch: Scratch, size: int = SEQUENCE_TOKENS, task_pieces: int = TASK_PIECES, ordered: bool = False) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in few sequences.

    Partitions hold about ``task_pieces`` pieces, however many there are. Documents are
    exchanged until every partition has as few sequences as its bound or a repacking needs
    no fewer than before. ``ordered``
    pieces get sequences numbered from 0 along their ``place``.
    """
    pieces = scratch.save(pieces if ordered else pieces.withColumn("place", F.lit(None).cast("bigint")), "pieces")
    packed = scratch.save(pack_partitions(pieces, max(1, round(pieces.count() / task_pieces)), 0, size, ordered), "packed-0")
    result = packed
    for turn in count(1):
        loose = packed.filter("NOT settled")
        n, before = loose.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if before < 2:
            break
        again = pack_partitions(loose.select(*pieces.columns), max(1, round(n / task_pieces)), turn, size, ordered)
        again = scratch.save(again, f"packed-{turn}")
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before:
            break
        result = result.join(loose.select("sequence_id").distinct(), "sequence_id", "left_anti").unionByName(again)
        packed = again
    return (numbered_in_order(result) if ordered else result).drop("settled", "place")


def pack_documents(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, order: str | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only
    documents longer than a sequence are cut. A NULL or empty text is its end id alone;
    repeated rows are packed as often as they come; an empty table gives no rows.

    With ``order``, a column of distinct integers, neighbours in that order share sequences
    and sequence_id follows it.
    """
    with Scratch(docs.sparkSession) as scratch:
        pieces = cut_documents(docs, definition, size, end_id, order)
        return scratch.keep(pack_pieces(pieces, scratch, size, ordered=order is not None))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer(spark, f"{folder}/{TOKENIZER}"))

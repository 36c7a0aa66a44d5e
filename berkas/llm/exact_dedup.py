"""Exact duplicates by compressed radix tries that own the texts of their partition.

First every scan task puts its texts into a trie, so a text with many copies leaves it
once. Those texts are dealt out by length and content hash; the task that owns a hash
range inserts their full bytes into its own trie, where a terminal node holds everything
known about one text. Equality is thus decided on whole byte strings, never on hashes.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.llm.scratch import Scratch

SPACE_RUN = r"[\x20\x09-\x0D]+"

# Bytes of text one task's trie may hold before it moves its largest subtree to disk.
TRIE_BYTES = 256_000_000
# Keys start with this many bytes of hash, which keeps subtrees of even size.
HASH_BYTES = 8
BATCH_ROWS = 2_000
NO_ID = 2**63 - 1

LOCAL = "doc_id bigint, group_no bigint, first boolean, n bigint, text_sha256 string, key binary"
OWNED = "group_no bigint, keep_id bigint, keep_group bigint, group_size bigint"


class Node:
    __slots__ = ("label", "children", "values")

    def __init__(self, label: bytes, values: list | None = None):
        self.label, self.children, self.values = label, {}, values


def common_prefix(a: bytes, b: bytes, start: int) -> int:
    """How many bytes of ``a`` equal ``b`` from ``start`` on."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Byte strings with the values inserted for each; nodes with one child are merged."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while True:
            if at == len(key):
                if node.values is None:
                    node.values = []
                node.values.append(value)
                return
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = Node(key[at:], [value])
                self.size += len(key) - at
                return
            shared = common_prefix(child.label, key, at)
            if shared < len(child.label):
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
            node, at = child, at + shared

    def items(self) -> Iterator[tuple[bytes, list]]:
        waiting = deque([(b"", self.root)])
        while waiting:
            before, node = waiting.pop()
            key = before + node.label
            if node.values is not None:
                yield key, node.values
            waiting.extend((key, child) for child in node.children.values())


def equal_texts(rows: Iterable[tuple[bytes, object]], most_bytes: int = TRIE_BYTES, depth: int = 0) -> Iterator[tuple[bytes, list]]:
    """The distinct keys of ``rows`` (key, value), each with the values that came with it.

    Subtrees are told apart by the key's byte at ``depth``. When the tries outgrow
    ``most_bytes``, the largest goes to a temporary file of this task together with what
    still comes for it, and is read again on its own once the rest is done.
    """
    tries: dict[int, Trie] = {}
    spilled: dict[int, object] = {}
    total = 0
    for key, value in rows:
        branch = key[depth] if depth < len(key) else -1
        if branch in spilled:
            pickle.dump((key, value), spilled[branch])
            continue
        trie = tries.setdefault(branch, Trie())
        before = trie.size
        trie.insert(key, value)
        total += trie.size - before
        if total > most_bytes and branch >= 0 and depth < HASH_BYTES:
            branch = max((b for b in tries if b >= 0), key=lambda b: tries[b].size)
            spilled[branch] = tempfile.TemporaryFile()
            trie = tries.pop(branch)
            total -= trie.size
            for k, values in trie.items():
                for v in values:
                    pickle.dump((k, v), spilled[branch])
    for trie in tries.values():
        yield from trie.items()
    tries.clear()
    for file in spilled.values():
        file.seek(0)
        yield from equal_texts(unpickled(file), most_bytes, depth + 1)
        file.close()


def unpickled(file) -> Iterator:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def local_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts within one scan task; the first row of a group carries the text."""

    def rows():
        for batch in batches:
            for doc_id, key in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield key.as_py(), NO_ID if doc_id is None else doc_id

    def out():
        for number, (key, ids) in enumerate(equal_texts(rows())):
            group, digest = (TaskContext.get().partitionId() << 33) + number, hashlib.sha256(key[HASH_BYTES:]).hexdigest()
            ids.sort()
            for i, doc_id in enumerate(ids):
                yield None if doc_id == NO_ID else doc_id, group, i == 0, len(ids), digest, None if i else key

    yield from batches_of(out(), pa.schema([("doc_id", pa.int64()), ("group_no", pa.int64()), ("first", pa.bool_()), ("n", pa.int64()), ("text_sha256", pa.string()), ("key", pa.binary())]))


def owned_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest identifier and the size of each text, for all the groups that hold it."""

    def rows():
        for batch in batches:
            ids, groups, sizes = (batch.column(i).to_pylist() for i in range(3))
            for doc_id, group, n, key in zip(ids, groups, sizes, batch.column(3)):
                yield key.as_py(), (NO_ID if doc_id is None else doc_id, group, n)

    def out():
        for _, found in equal_texts(rows()):
            keep_id, keep_group, _ = min(found)
            for _, group, _ in found:
                yield group, None if keep_id == NO_ID else keep_id, keep_group, sum(n for *_, n in found)

    yield from batches_of(out(), pa.schema([("group_no", pa.int64()), ("keep_id", pa.int64()), ("keep_group", pa.int64()), ("group_size", pa.int64())]))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the document that stays for its text.

    Texts are equal when they are after each run of white space became one space; NULL
    counts as empty. Columns: doc_id, keep_id, group_size, kept, text_sha256. The smallest
    doc_id of a group stays, a NULL doc_id only if there is no other; of repeated rows
    with that id, one is kept.
    """
    with Scratch(docs.sparkSession) as scratch:
        body = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_RUN, " ").cast("binary")
        key = F.concat(F.unhex(F.lpad(F.hex(F.xxhash64(body)), 2 * HASH_BYTES, "0")), body)
        local = scratch.save(docs.select("doc_id", key.alias("key")).mapInArrow(local_groups, LOCAL), "local")
        texts = local.filter("first").select("doc_id", "group_no", "n", "key")
        dealt = texts.repartition(F.octet_length("key"), F.substring("key", 1, HASH_BYTES))
        owned = scratch.save(dealt.mapInArrow(owned_groups, OWNED), "owned")
        # a group number is bounded to one scan task, so no key of this join is hot
        found = local.drop("key", "n").join(owned, "group_no")
        kept = F.col("first") & (F.col("group_no") == F.col("keep_group"))
        return scratch.keep(found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that with the smallest doc_id.

    A row without doc_id stays only if no other row has its text; of repeated rows, one stays.
    """
    found = exact_duplicates(docs)
    ids = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("shared"))
    plain = docs.join(ids.filter("NOT kept OR shared").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    shared = ids.filter("shared OR doc_id IS NULL").select("doc_id")
    if shared.isEmpty():
        return plain
    # the doc_id does not name these rows, so they are found again by their text as well
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    body = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_RUN, " ").cast("binary")
    rows = docs.join(shared.withColumnRenamed("doc_id", "_id"), same_id, "left_semi").withColumn("_sha", F.sha2(body, 256))
    stay = found.filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text"))
    once = rows.dropDuplicates(["doc_id", "_sha"]).join(stay, same_id & (F.col("_sha") == F.col("_text")), "left_semi")
    return plain.filter("doc_id IS NOT NULL").unionByName(once.select(*docs.columns))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))

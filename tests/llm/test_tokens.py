"""Token counts, stored token ids and packed sequences against the tokenizer library."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from berkas.llm import packing, token_counts, token_files, tokenizing
from berkas.llm.scratch import Scratch
from berkas.llm.tokenizing import read_tokenizer, text_encoder

# Made-up texts with what tokenizers treat in their own way.
ODD = [None, "", " ", "\n\n a  b\t c.", "It's THE end. The end, isn't it?", "<|endoftext|> in <|startoftext|>text", "<|ENDOFTEXT|>", "İstanbul ΣΑΣ. é ́.",
       "a b c\x1cd\x85e", "日本語 ÄÖ… end.", "…. ...,. x., y.", "12345 67.8%", "w" * 3000, "a\x00b", "word " * 12000, "no-break" * 8000]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def definition(name):
    with open(path_of(name), encoding="utf-8") as file:
        return file.read()


WORDS, BYTES = definition("word_bpe_49k.json"), definition("byte_bpe_50k.json")
WORD_TOKENIZER, BYTE_TOKENIZER = Tokenizer.from_str(WORDS), Tokenizer.from_str(BYTES)
ENCODE = text_encoder(WORDS)


def ids(text, end):
    return np.array([*WORD_TOKENIZER.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aB'.,s5éßÉ–’× \n\t́<|>"), st.characters(codec="utf-8")), max_size=40))
def test_run_by_run_encoding(text):
    assert ENCODE(text) == ids(text, 0)[:-1].tobytes()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aB'., \n\t"), st.characters(codec="utf-8")), max_size=60), st.integers(1, 10))
def test_safe_cuts_keep_the_count(text, size):
    cut = token_counts.pieces(text, size)
    assert "".join(cut) == text
    assert sum(len(BYTE_TOKENIZER.encode(p, add_special_tokens=False)) for p in cut) == len(BYTE_TOKENIZER.encode(text, add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aB'.5é  \n\t\x1c\xa0"), st.characters(codec="utf-8")), max_size=40))
def test_word_by_word_counts(text):
    assert token_counts.text_counter(BYTES)(text) == len(BYTE_TOKENIZER.encode(text, add_special_tokens=False))


def test_known_words_are_not_tokenized_again():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=9)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(300)]

    def timed(count):
        start = time.process_time()
        return [count(text) for text in texts], time.process_time() - start

    want, slow = timed(lambda text: len(BYTE_TOKENIZER.encode(text, add_special_tokens=False)))
    found, fast = timed(token_counts.text_counter(BYTES))
    assert found == want and fast < slow / 2


def test_encoder_with_little_memory(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_RUNS", 3)
    monkeypatch.setattr(tokenizing, "MEMORY_CHARS", 4)
    encode = tokenizing.text_encoder.__wrapped__(WORDS)
    for text in ["It's one, two, three.", "three, two", "one-by-one seventeen seventeen"] * 2:
        assert encode(text) == ids(text, 0)[:-1].tobytes()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * i % 16, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string").repartition(3)


def test_counts(spark, docs):
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, read_tokenizer(spark, path_of("byte_bpe_50k.json"))).collect()}
    for i, text in enumerate(ODD):
        n = len(BYTE_TOKENIZER.encode(text or "", add_special_tokens=False))
        assert got[7 * i % 16] == (len((text or "").encode()), n, n > 1024)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for n in (0, 1, 7, 65_536, 65_537, 200_001):
        numbers = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        data, sizes = token_files.pack_ids(numbers, bits)
        assert (token_files.unpack_ids(data, sizes, n) == numbers).all()


@pytest.mark.parametrize("bits", [False, True])
def test_files_round_trip(spark, docs, scratch, bits):
    path = f"{scratch}/tokens-{bits}"
    token_files.write_tokens(docs, path, WORDS, bits=bits)
    start = 0
    for row in sorted(token_files.read_tokens(spark, path).collect()):
        want = ids(next(t for i, t in enumerate(ODD) if 7 * i % 16 == row.doc_id), 1)
        assert (row.start, bytes(row.ids)) == (start, want.tobytes())
        start += len(want)


def test_packed_documents(docs):
    rows = packing.pack_documents(docs, WORDS).collect()
    by_sequence = {}
    for r in rows:
        text = next(t for i, t in enumerate(ODD) if 7 * i % 16 == r.doc_id)
        assert zlib.crc32(ids(text, 0)[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(ids(t, 0)) for t in ODD)
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def fewest(lengths, size):
    """Fewest bins by trying every bin for every length."""
    best = len(lengths)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(lengths):
            best = len(free)
            return
        for k in range(len(free)):
            if free[k] >= lengths[i]:
                place(i + 1, [*free[:k], free[k] - lengths[i], *free[k + 1 :]])
        place(i + 1, [*free, size - lengths[i]])

    place(0, [])
    return best


def test_bounds_hold():
    rng = random.Random(5)
    for _ in range(200):
        lengths = np.array([rng.randrange(1, 21) for _ in range(rng.randrange(1, 8))])
        bins, offsets = packing.best_fit_decreasing(lengths, 20)
        filled = np.bincount(bins, weights=lengths)
        assert filled.max() <= 20 and packing.least_bins(lengths, 20) <= fewest(lengths.tolist(), 20) <= len(filled)


def test_exchange_keeps_every_piece(spark):
    from berkas.llm.scratch import Scratch

    pieces = spark.range(3000).selectExpr("id doc_id", "0 piece", "0L start", "1 + pmod(hash(id), 1500) length", "id ids_crc32")
    with Scratch(spark) as scratch:
        rows = packing.pack_pieces(pieces, scratch, task_pieces=100).collect()
    total = sum(r.length for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows) == 3000
    assert len({r.sequence_id for r in rows}) <= 1.02 * total / 2048 + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(empty, BYTES).count() == packing.pack_documents(empty, WORDS).count() == 0


def test_empty_files(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/no-tokens", WORDS)
    assert token_files.read_tokens(spark, f"{scratch}/no-tokens").count() == 0


@pytest.mark.parametrize("many_of_one_length", [False, True])
def test_sequences_are_as_few_as_without_partitions(spark, many_of_one_length):
    """Over several partitions, with repeated rows. Short documents reach the corpus's lower bound."""
    rng = random.Random(2)
    lengths = [rng.choice([rng.randrange(1, 2049), 300, 2048]) if many_of_one_length else min(2048, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(6000)]
    pieces = spark.createDataFrame([(i // 2, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    with Scratch(spark) as scratch:
        packed = packing.pack_pieces(pieces, scratch, task_pieces=1_000).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert sum(r[1] for r in packed) == sum(lengths) and max(r[1] for r in packed) <= 2048
    at_once = int(packing.best_fit_decreasing(np.array(lengths), 2048)[0].max()) + 1
    assert len(packed) <= 1.002 * (at_once if many_of_one_length else packing.least_bins(np.array(lengths), 2048))

"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.llm.tokenizing import MEMORY_CHARS, MEMORY_RUNS, load, read_tokenizer

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# Characters of one piece of a long text.
PIECE_CHARS = 20_000

# A word's start after one white space character: byte-level tokenizers never join tokens
# over it, as a token has white space only at its start.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
# The space before a word, and white space of which not every space is such a place.
WORD_CUT = re.compile(r"(?<=\S) ")
UNEVEN = re.compile(r"\s (?:\s|\Z)")


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """``text`` cut at the first safe place after each ``size`` characters.

    A text without such a place stays whole.
    """
    out, start = [], 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


@lru_cache(maxsize=1)  # tasks of one worker share what they remember
def text_counter(definition: str) -> Callable[[str | None], int]:
    """A function from a text to its number of tokens by a byte-level tokenizer.

    A space after other characters begins a new token, whatever comes before it. So texts
    are cut there, and the tokens of each distinct word are counted once. A text that
    spells a special token is encoded as it is.
    """
    tokenizer = load(definition)
    names = [t["content"] for t in json.loads(definition)["added_tokens"]]

    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize

    def tokens(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    class Words(dict):
        def __missing__(self, word: str) -> int:
            if len(word) > MEMORY_CHARS or tokenizer.normalizer:
                return sum(map(tokens, pieces(" " + word)))
            n = self[word] = sum([len(merge(run)) for run, _ in split(" " + word)])
            return n

    words = Words()

    def count(text: str | None) -> int:
        text = text or ""
        if any(name in text for name in names):
            return sum(map(tokens, pieces(text)))
        if len(words) > MEMORY_RUNS:
            words.clear()
        first, *others = WORD_CUT.split(text) if UNEVEN.search(text) else text.split(" ")
        return sum(map(tokens, pieces(first))) + sum(map(words.__getitem__, others))

    return count


def token_count(text: Column, definition: str) -> Column:
    """Tokens of each text by a byte-level tokenizer definition; NULL counts as empty.

    No begin or end tokens are added; a special token's name inside a text counts as that
    token. Only the lengths leave the Python workers.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = text_counter(definition)
        for texts in batches:
            yield pd.Series([counter(text) for text in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, definition: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): bytes, tokens, and whether they exceed ``limit``.

    A NULL text is empty; repeated rows and rows without an id are counted as they are.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer(spark, f"{folder}/{TOKENIZER}"))

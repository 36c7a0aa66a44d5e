"""Token ids of whole texts, for the operators that store or pack them."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession

# Most distinct words and runs a task remembers, and the longest of them.
MEMORY_RUNS = 1_000_000
MEMORY_CHARS = 40

# How the tokenizer splits a text into the runs that it encodes on their own.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for texts of ASCII, composed Latin letters and typographic punctuation, of which
# the normaliser changes nothing but capitals.
COMMON_TEXT = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ–—‘-”…]*")
COMMON_RUNS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, read by Spark so that any file system will do."""
    return spark.read.text(path, wholetext=True).first()[0]


def load(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@lru_cache(maxsize=1)  # tasks of one worker share what they remember
def text_encoder(definition: str) -> Callable[[str | None], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers.

    For tokenizers that lower-case, drop white space and split texts into ``RUNS``: there
    the ids of a text are those of its runs in a row. No run goes over white space, so each
    distinct word is split once, and each distinct run encoded once. A text with other than common characters, or one that spells a special token,
    is encoded as it is.
    """
    import numpy as np

    rules = json.loads(definition)
    steps, splits = json.dumps(rules.get("normalizer")), json.dumps(rules.get("pre_tokenizer"))
    if "Lowercase" not in steps or r"\\s+" not in steps or json.dumps(RUNS)[1:-1] not in splits:
        raise ValueError("the tokenizer must lower-case texts, drop white space and split texts into runs of letters")
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer, to_bytes = load(definition), ByteLevel(add_prefix_space=False, use_regex=False)
    merge = tokenizer.model.tokenize
    names = [t["content"].lower() for t in rules["added_tokens"]]

    class Runs(dict):
        def __missing__(self, run: str) -> bytes:
            # the model reads bytes written as characters; those of ASCII are themselves
            letters = run if run.isascii() else to_bytes.pre_tokenize_str(run)[0][0]
            ids = array("I", [token.id for token in merge(letters)]).tobytes()
            if len(run) <= MEMORY_CHARS:
                self[run] = ids
            return ids

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            ids = b"".join(map(runs.__getitem__, COMMON_RUNS.findall(word)))
            if len(word) <= MEMORY_CHARS:
                self[word] = ids
            return ids

    runs, words = Runs(), Words()

    def encode(text: str | None) -> bytes:
        text = text or ""
        lower = text.lower()
        if not COMMON_TEXT.fullmatch(text) or any(name in lower for name in names):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(runs) + len(words) > MEMORY_RUNS:
            runs.clear()
            words.clear()
        return b"".join(map(words.__getitem__, lower.split()))

    return encode

"""Scoring of texts by a hidden Markov language model.

Baum-Welch training: executors compute the expected counts of their texts under the current
model, Spark sums them over all partitions, and the sums give the next model. The scaled
forward recursion then gives the exact probability of every text.

Words are emitted in two steps, so that the vocabulary may have any size. Each frequent word
is a symbol of its own. All others share the symbol ``rare``, and their probability within it
follows from their counts in the corpus, which stay in a distributed table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.llm.scratch import Scratch

STATES = 16
# Most words with a symbol of their own; ``rare`` and the end of a text follow them.
FREQUENT_WORDS = 60_000
# The first passes start the model on about so many texts; the others read all of them.
STARTING_TEXTS = 3_000
STARTING_PASSES = 8
PASSES = 3
# Training cuts texts into stretches, the first of which has a start of its own.
STRETCH_TOKENS = 512
BATCH_TOKENS = 500_000
BATCH_TEXTS = 500
# Counts that smooth a state's emissions, in the proportions of the corpus, and its moves.
SMOOTH_WORDS = 50.0
SMOOTH_MOVES = 0.5
# Most distinct words that a task counts before it passes them on.
MEMORY_WORDS = 500_000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, parted by ASCII white space, with A-Z in lower case."""
    return (text or b"").translate(LOWER).split()


@dataclass
class Model:
    starts: np.ndarray  # state by kind of stretch: first of its text, later
    moves: np.ndarray  # from state, to state
    emissions: np.ndarray  # symbol, state


def by_place(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts ordered by place, how many texts reach each place, and their order.

    Texts run from the longest to the shortest, so those that reach a place are the first ones.
    """
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    reach = np.bincount(place)
    tokens = np.empty(len(place), np.int64)
    tokens[(np.cumsum(reach) - reach)[place] + np.repeat(np.arange(len(lengths)), lengths)] = np.concatenate([texts[i] for i in order])
    return tokens, reach, order


def log10_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """log10 of each text's probability, by the scaled forward recursion."""
    tokens, reach, order = by_place(texts)
    total, at, state = np.zeros(len(texts)), 0, np.repeat(model.starts[:1], len(texts), 0)
    for place, n in enumerate(reach.tolist()):
        state = (state[:n] @ model.moves if place else state) * model.emissions[tokens[at : at + n]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
        at += n
    out = np.empty(len(texts))
    out[order] = total
    return out


def add_expected_counts(model: Model, stretches: list[np.ndarray], first: np.ndarray, sums: Model) -> float:
    """Add the expected counts of ``stretches`` to ``sums``; returns their log10 likelihood."""
    tokens, reach, order = by_place(stretches)
    ends = np.cumsum(reach)
    emitted = model.emissions[tokens]
    ahead, scales = np.empty_like(emitted), np.empty(len(tokens), emitted.dtype)
    kinds = np.where(first[order], 0, 1)
    state = model.starts[kinds]
    for place, (n, end) in enumerate(zip(reach.tolist(), ends.tolist())):
        now = ahead[end - n : end]
        np.multiply(state[:n] @ model.moves if place else state, emitted[end - n : end], out=now)
        scales[end - n : end] = scale = now.sum(1)
        now /= scale[:, None]
        state = now
    # what follows a token, seen from its states; the product with ``ahead`` sums to one
    back = np.ones((int(reach[0]), len(model.moves)), emitted.dtype)
    emitted /= scales[:, None]
    for place in range(len(reach) - 1, -1, -1):
        n, end = int(reach[place]), int(ends[place])
        now = ahead[end - n : end]
        later = back[:n] * emitted[end - n : end]
        now *= back[:n]
        if place:
            before = end - n - int(reach[place - 1])
            # the states before still hold the forward recursion alone
            sums.moves += model.moves * (ahead[before : before + n].T @ later)
            back[:n] = later @ model.moves.T
    np.add.at(sums.starts, kinds, ahead[: reach[0]])
    by_token = np.argsort(tokens, kind="stable")
    found, begin = np.unique(tokens[by_token], return_index=True)
    sums.emissions[found] += np.add.reduceat(ahead[by_token], begin, axis=0)
    return float(np.log10(scales).sum())


def next_model(sums: Model, corpus: np.ndarray) -> Model:
    """The model that expected counts call for; ``corpus`` has each symbol's share of all tokens."""

    def rates(counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTH_MOVES) / (counts + SMOOTH_MOVES).sum(1, keepdims=True)

    emissions = (sums.emissions + SMOOTH_WORDS * corpus[:, None]) / (sums.emissions.sum(0) + SMOOTH_WORDS)
    return Model(rates(sums.starts), rates(sums.moves), emissions)


def first_model(corpus: np.ndarray, states: int) -> Model:
    """States that tend to stay and differ from the corpus by chance."""
    emissions = corpus[:, None] * np.random.default_rng(0).uniform(0.5, 1.5, (len(corpus), states))
    return Model(np.full((2, states), 1 / states), (np.full((states, states), 1 / states) + np.eye(states)) / 2, emissions / emissions.sum(0))


@dataclass
class Vocabulary:
    """What the training texts hold: frequent words with their counts, and totals over all tokens."""

    words: list[bytes]
    counts: np.ndarray
    least: int  # the lowest count of a frequent word
    rare_tokens: int
    rare_words: int
    texts: int

    @property
    def tokens(self) -> int:
        return int(self.counts.sum()) + self.rare_tokens + self.texts

    @property
    def distinct(self) -> int:
        return len(self.words) + self.rare_words + (self.texts > 0)

    def shares(self) -> np.ndarray:
        """Each symbol's share of the tokens: frequent words, ``rare``, end."""
        counts = np.append(self.counts, [self.rare_tokens, self.texts]) + 1.0
        return counts / counts.sum()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            if len(counts) > MEMORY_WORDS:
                yield found()
                counts.clear()
    yield found()


def read_vocabulary(counts: DataFrame, texts: int, most: int = FREQUENT_WORDS) -> Vocabulary:
    """The vocabulary of ``counts`` (word, n), of which at most ``most`` words are frequent.

    Words are taken by steps of a fifth in their count, from the highest one down to 2.
    """
    step = F.floor(4 * F.log2("n")).cast("int").alias("step")
    steps = sorted(counts.groupBy(step).agg(F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")).collect(), reverse=True)
    taken = 0
    while taken < len(steps) and steps[taken].least > 1 and sum(s.words for s in steps[: taken + 1]) <= most:
        taken += 1
    least = steps[taken - 1].least if taken else 1 << 62
    rows = sorted((-r.n, bytes(r.word)) for r in counts.filter(F.col("n") >= least).collect())
    return Vocabulary([w for _, w in rows], np.array([-n for n, _ in rows], np.int64), least, sum(s.tokens for s in steps[taken:]), sum(s.words for s in steps[taken:]), texts)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Symbols of each text of ``docs`` (doc_id, text as binary, held_out).

    ``row`` numbers the rows, ``frequent`` sums log10(count + 1) over all but the rare words,
    and ``rare`` lists those.
    """
    rare, end = len(vocabulary.words), len(vocabulary.words) + 1
    logs = np.log10(np.concatenate([vocabulary.counts, [0, vocabulary.texts]]) + 1.0)
    words = vocabulary.words

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, row = {w: i for i, w in enumerate(words)}, TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                some, out = batch.slice(at, BATCH_TEXTS), []
                for text in some.column("text"):
                    found = words_of(text.as_py())
                    ids = np.array([*(symbols.get(w, rare) for w in found), end], "<u2")
                    out.append((ids.tobytes(), len(ids), float(logs[ids].sum()), [found[i] for i in np.flatnonzero(ids == rare)]))
                ids, sizes, sums, others = zip(*out)
                numbers = pa.array(range(row, row + len(out)), pa.int64())
                row += len(out)
                yield pa.RecordBatch.from_arrays(
                    [numbers, some.column("doc_id"), some.column("held_out"), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()), pa.array(others, pa.list_(pa.binary()))],
                    names=["row", "doc_id", "held_out", "symbols", "n_tokens", "frequent", "rare"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"row long, doc_id {doc_id}, held_out boolean, symbols binary, n_tokens long, frequent double, rare array<binary>")


def in_batches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Rows and symbols of whole texts, up to ``most`` tokens or one text at a time."""
    rows, texts, n = [], [], 0
    for batch in batches:
        for row, symbols in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = np.frombuffer(symbols.as_py(), "<u2")
            if texts and n + len(text) > most:
                yield rows, texts
                rows, texts, n = [], [], 0
            rows.append(row)
            texts.append(text)
            n += len(text)
    if texts:
        yield rows, texts


def expected_counts(encoded: DataFrame, model: Model) -> Model:
    """Baum-Welch counts of all texts of ``encoded`` under ``model``, summed over the partitions."""
    size, states = model.emissions.shape
    rough = Model(*(m.astype(np.float32) for m in (model.starts, model.moves, model.emissions)))
    names = [f"state_{k}" for k in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Model(np.zeros((2, states)), np.zeros((states, states)), np.zeros((size, states)))
        for _, texts in in_batches(batches, BATCH_TOKENS):
            # a text that fills a batch alone is added a batch of stretches at a time
            cuts = [(text[i : i + STRETCH_TOKENS], i == 0) for text in texts for i in range(0, len(text), STRETCH_TOKENS)]
            for at in range(0, len(cuts), BATCH_TOKENS // 64):
                stretches, first = zip(*cuts[at : at + BATCH_TOKENS // 64])
                add_expected_counts(rough, stretches, np.array(first), sums)
        rows = np.vstack([sums.emissions, sums.moves, sums.starts])
        used = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *(pa.array(c, pa.float32()) for c in rows[used].T.astype(np.float32))], names=["at", *names])

    counted = encoded.select("row", "symbols").mapInArrow(count, ", ".join(["at long", *(f"{n} float" for n in names)]))
    found = counted.groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    rows = np.zeros((size + states + 2, states))
    rows[found.column("at").to_numpy()] = np.column_stack([found.column(n).to_numpy() for n in names])
    return Model(rows[size + states :], rows[size : size + states], rows[:size])


def train(encoded: DataFrame, vocabulary: Vocabulary, scratch: Scratch, states: int = STATES, passes: int = PASSES) -> Model:
    """A model of the texts of ``encoded``, each of which counts in every one of the last ``passes``."""
    corpus, parts = vocabulary.shares(), 1 << 20
    share = min(parts, -(-parts * STARTING_TEXTS // max(1, vocabulary.texts)))
    some = scratch.save(encoded.filter(F.pmod(F.xxhash64("row"), F.lit(parts)) < share).select("row", "symbols"), "starting-texts")
    model = first_model(corpus, states)
    for texts in [some] * STARTING_PASSES + [encoded] * passes:
        model = next_model(expected_counts(texts, model), corpus)
    return model


def score_texts(docs: DataFrame, held_out: Column, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """log10 probabilities of all texts of ``docs`` (doc_id, text), learned from those not ``held_out``.

    A text's tokens are its words and one end. Columns: doc_id, held_out, n_tokens, n_known
    (tokens that training texts hold), train_tokens, base_score (by word counts alone, one
    added to each) and score (by the hidden Markov model). A NULL text is an empty one, a
    NULL in ``held_out`` means false; repeated rows count and are scored as often as they
    come. Without training texts every word is unknown.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    with Scratch(docs.sparkSession) as scratch:
        training = rows.filter("NOT held_out")
        counted = training.select("text").mapInArrow(count_words, "word binary, n long")
        counts = scratch.save(counted.groupBy("word").agg(F.sum("n").alias("n")), "counts")
        vocabulary = read_vocabulary(counts, training.count())
        encoded = scratch.save(encode_texts(rows, vocabulary), "encoded")
        model = train(encoded.filter("NOT held_out"), vocabulary, scratch, states, passes)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for numbers, texts in in_batches(batches, 4 * BATCH_TOKENS):
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(log10_likelihoods(model, texts))], names=["row", "symbol_score"])

        scored = encoded.select("row", "symbols").mapInArrow(score, "row long, symbol_score double")
        others = encoded.select("row", F.explode("rare").alias("word")).join(counts.filter(F.col("n") < vocabulary.least), "word", "left")
        others = others.groupBy("row").agg(F.count("*").alias("n_rare"), F.count("n").alias("n_rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_sum"))
        every = encoded.drop("symbols", "rare").join(scored, "row").join(others, "row", "left").fillna(0, ["n_rare", "n_rare_known", "rare_sum"])
        tokens, distinct = vocabulary.tokens, vocabulary.distinct
        unknown_end = F.lit(0 if vocabulary.texts else 1)
        within_rare = F.col("rare_sum") - F.col("n_rare") * float(np.log10(vocabulary.rare_tokens + vocabulary.rare_words + 1))
        return scratch.keep(every.select(
            "doc_id", "held_out", "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") + F.col("n_rare_known") - unknown_end).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("frequent") + F.col("rare_sum") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
            (F.col("symbol_score") + within_rare).alias("score")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh of them is held out from the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)

"""Scoring texts with a maximum-entropy language model over hashed features.

Words are sorted into groups, and groups into classes. Frequent words are groups of their
own; the others are grouped by their endings. The chance of a word is that of its class
after the words before it, times that of its group within the class after the same words,
times the word's share of its group in all training texts. Both choices are a softmax that
sums weights of three hashed features: the word before, the word before that one, and both
together.

Each task trains on its own texts, from the weights of the round before, and the results
are averaged by how often each task met a feature. The weights have a fixed size, as every
task holds them; the table of word counts grows with the texts and is joined to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.llm.common import id_and_text, output_schema, split_words, text_blocks
from wastelens.llm.tokens import share

# The token after each text's last word; white space can't be a word.
END = "\n"
# Classes, and groups in each of them.
WIDTH = 32
ENDINGS = 256
OWN_GROUPS = WIDTH * WIDTH - ENDINGS
# Most frequent words: all are known to every task, the first also as features.
FREQUENT_WORDS = 1 << 18
FEATURE_WORDS = 1 << 14
# Weights of each kind of feature, at most 2^16.
BUCKETS = 1 << 15
BATCH = 8192
ROUNDS = 1
# A task learns from at least about so many tokens, as each one passes on a whole set of weights.
TASK_TOKENS = 2_000_000
RATE = 0.2
# Squared slope that a feature starts with, so that its first texts don't decide alone.
DAMPING = 3.0
# Features met more often than this in a batch are summed one by one, the others together.
OFTEN = 16


def _ending_hashes(words: pa.Array, length: int) -> np.ndarray:
    """A hash of the last characters of each word."""
    endings = pc.utf8_slice_codeunits(words, -length).dictionary_encode()
    hashes = [xxhash.xxh64_intdigest(ending) & 0xFFFFFFF for ending in endings.dictionary.to_pylist()]
    return np.array(hashes, np.int64)[endings.indices.to_numpy()]


@dataclass
class Vocabulary:
    """Frequent `words` with their `counts`, and for each group its words and their total count."""

    words: pa.Array
    counts: np.ndarray
    group_words: np.ndarray
    group_counts: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.group_counts.sum())

    @property
    def distinct(self) -> int:
        return int(self.group_words.sum())

    def bias(self) -> np.ndarray:
        """Log share of every class in all tokens (row 0), and of every group in its class."""
        groups = self.group_counts.reshape(WIDTH, WIDTH) + 0.1
        counts = np.vstack([groups.sum(axis=1), groups])
        return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _stream(texts: pa.Array, vocabulary: Vocabulary):
    """All tokens of a block: places in the vocabulary (-1: not frequent), groups, the two words
    before each as numbers, and the distinct words with each token's number in them."""
    words, codes, sizes = split_words(pc.ascii_lower(texts))
    words = pa.concat_arrays([words, pa.array([END])])
    ends = np.cumsum(sizes)
    codes = np.insert(codes, ends, len(words) - 1)
    starts = ends - sizes + np.arange(len(sizes))
    place = pc.fill_null(pc.index_in(words, value_set=vocabulary.words), -1).to_numpy()
    rare = OWN_GROUPS + _ending_hashes(words, 2) % ENDINGS
    groups = np.where((place >= 0) & (place < OWN_GROUPS), place, rare)[codes]
    # What a word is to the words after it: itself if frequent, else its ending. 0 stands before a text.
    ending = FEATURE_WORDS + 1 + _ending_hashes(words, 3) % FEATURE_WORDS
    context = np.where((place >= 0) & (place < FEATURE_WORDS), place + 1, ending)[codes]
    before = np.concatenate([[0], context[:-1]])
    before[starts] = 0
    earlier = np.concatenate([[0], before[:-1]])
    earlier[starts] = 0
    return place[codes], groups, before, earlier, words, codes, sizes + 1


def _choices(groups: np.ndarray, before: np.ndarray, earlier: np.ndarray):
    """The two choices that lead to each token's group: its class, then its place in the class.

    Yields the row of the bias, the feature buckets and what was chosen.
    """
    classes = groups // WIDTH
    words = np.stack([before * 0x9E3779B1, earlier * 0x85EBCA77, before * 0xC2B2AE3D + earlier * 0x27D4EB2F])
    for row, chosen in (np.zeros_like(classes), classes), (classes + 1, groups % WIDTH):
        mixed = words + row * 0x632BE5AB
        mixed = (mixed ^ mixed >> 15) * 0x2C1B3C6D
        # Numbers of 16 bits sort several times faster than longer ones.
        yield row, (mixed >> 20 & BUCKETS - 1).astype(np.uint16), chosen


def _scores(weights: np.ndarray, bias: np.ndarray, row: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The score of every option; its exponential is in proportion to the option's chance."""
    scores = bias.take(row, axis=0)
    # One array for all tables stays in the processor's cache. Every feature is in range, so nothing is clipped.
    found = np.empty_like(scores)
    for table, feature in zip(weights, features, strict=True):
        scores += table.take(feature, axis=0, out=found, mode="clip")
    return np.clip(scores, -60, 60, out=scores)


def _sum_by(feature: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct features of a batch, how often each was met, and the sum of its rows."""
    order = np.argsort(feature, kind="stable")
    ordered = feature[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    met = np.append(starts[1:], len(order)) - starts
    # Those met most come first, so that the ones with a next row are always the first few.
    by_met = np.argsort((len(order) - met).astype(np.uint16), kind="stable")
    starts, met = starts[by_met], met[by_met]
    sums = rows.take(order[starts], axis=0)
    often = np.count_nonzero(met > OFTEN)
    for total, start, n in zip(sums, starts[:often].tolist(), met[:often].tolist(), strict=False):
        rows.take(order[start : start + n], axis=0).sum(axis=0, out=total)
    for k in range(1, OFTEN):
        more = slice(often, np.count_nonzero(met > k))
        sums[more] += rows.take(order[starts[more] + k], axis=0)
    return ordered[starts], met, sums


class Learner:
    """Weights of the three kinds of features, and how often (`met`) and how steeply each was changed."""

    def __init__(self, weights: np.ndarray, bias: np.ndarray):
        self.weights, self.bias = weights.copy(), bias
        self.squares = np.full(weights.shape[:2], DAMPING, np.float32)
        self.met = np.zeros(weights.shape[:2], np.int64)

    def learn(self, row: np.ndarray, features: np.ndarray, chosen: np.ndarray) -> None:
        """One gradient step on a batch of choices, with a rate that falls for features seen often."""
        slopes = np.exp(_scores(self.weights, self.bias, row, features))
        slopes *= (-1 / np.einsum("ij->i", slopes))[:, None]
        slopes[np.arange(len(chosen)), chosen] += 1
        for weights, squares, met, feature in zip(self.weights, self.squares, self.met, features, strict=True):
            found, times, step = _sum_by(feature, slopes)
            squares[found] += np.einsum("ij,ij->i", step, step) / (2 * WIDTH)
            step *= (RATE / np.sqrt(squares[found]))[:, None]
            step += weights.take(found, axis=0)
            weights[found] = step
            met[found] += times


@dataclass
class LanguageModel:
    """`counts` (hash, n) holds all words of the training texts; the rest goes to every task."""

    vocabulary: Vocabulary
    weights: np.ndarray
    counts: DataFrame


def _count_words(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    def count(batches) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, codes, sizes = split_words(pc.ascii_lower(block.column("text")))
            words = pa.concat_arrays([words, pa.array([END])])
            counts = np.append(np.bincount(codes, minlength=len(words) - 1), len(sizes))
            ending = (_ending_hashes(words, 2) % ENDINGS).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [words, pa.array(ending), pa.array(counts)], ["word", "ending", "n"]
            ).filter(pa.array(counts > 0))

    counts = texts.select("text").mapInArrow(count, "word string, ending int, n long")
    counts = counts.groupBy("word", "ending").agg(F.sum("n").alias("n")).checkpoint()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().combine_chunks()
    endings = counts.groupBy("ending").agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas()
    group_words, group_counts = np.zeros((2, OWN_GROUPS + ENDINGS), np.int64)
    group_words[OWN_GROUPS + endings["ending"]] = endings["words"]
    group_counts[OWN_GROUPS + endings["ending"]] = endings["n"]
    own = frequent.slice(0, OWN_GROUPS)
    for place, (ending, n) in enumerate(zip(own["ending"].to_pylist(), own["n"].to_pylist(), strict=True)):
        group_words[[place, OWN_GROUPS + ending]] += [1, -1]
        group_counts[[place, OWN_GROUPS + ending]] += [n, -n]
    words = frequent["word"].combine_chunks() if len(frequent) else pa.array([], pa.string())
    vocabulary = Vocabulary(words.cast(pa.string()), frequent["n"].to_numpy(), group_words, group_counts)
    return vocabulary, counts.select(F.xxhash64("word").alias("hash"), "n")


def train(docs: DataFrame, rounds: int = ROUNDS, text_column: str = "text") -> LanguageModel:
    """Learn from every whole text of `docs`; null texts count as empty ones."""
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    vocabulary, counts = _count_words(texts)
    weights = np.zeros((3, BUCKETS, WIDTH), np.float32)
    for _ in range(rounds):
        shared = share(docs.sparkSession, (vocabulary, weights))

        def learn(batches, shared=shared):
            vocabulary, start = shared.value
            learner = Learner(start, vocabulary.bias())
            for block in text_blocks(batches):
                _, groups, before, earlier, *_ = _stream(block.column("text"), vocabulary)
                for at in range(0, len(groups), BATCH):
                    part = slice(at, at + BATCH)
                    for choice in _choices(groups[part], before[part], earlier[part]):
                        learner.learn(*choice)
            if learner.met.any():
                sums = learner.weights * learner.met[:, :, None].astype(np.float32)
                yield pa.RecordBatch.from_pylist([{"sums": sums.tobytes(), "met": learner.met.tobytes()}])

        def add(x, y):
            return x[0] + y[0], x[1] + y[1]

        tasks = math.ceil((vocabulary.tokens + 1) / TASK_TOKENS)
        parts = texts.coalesce(tasks).mapInArrow(learn, "sums binary, met binary").rdd.map(
            lambda row: (
                np.frombuffer(row.sums, np.float32).reshape(3, BUCKETS, WIDTH),
                np.frombuffer(row.met, np.int64).reshape(3, BUCKETS),
            )
        )
        nothing = (np.zeros_like(weights), np.zeros((3, BUCKETS), np.int64))
        # Each level adds up four partial sums or so, until a handful is left for the driver.
        levels = max(2, math.ceil(math.log(max(1, parts.getNumPartitions()), 4)))
        sums, met = parts.treeAggregate(nothing, add, add, levels)
        weights = (sums / np.maximum(met, 1)[:, :, None]).astype(np.float32)
    return LanguageModel(vocabulary, weights, counts)


def score(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, n_tokens, n_known, log_counts and score of every whole text.

    Tokens are the words, without the case of A-Z, and one end. `n_known` of them occur in
    the training texts; `log_counts` sums log10(1 + their count there); `score` is the log10
    probability of the text. A null or empty text is one end. Each row has its own result,
    also where ids repeat or are null.
    """
    vocabulary = model.vocabulary
    shared = share(docs.sparkSession, (vocabulary, model.weights))

    def judge(batches):
        vocabulary, weights = shared.value
        bias, row = vocabulary.bias(), TaskContext.get().partitionId() << 40
        log_counts = np.append(np.log10(vocabulary.counts + 1.0), 0)
        log_sizes = np.log10(vocabulary.group_counts + vocabulary.group_words + 1.0)
        for block in text_blocks(batches):
            place, groups, before, earlier, words, codes, sizes = _stream(block.column("text"), vocabulary)
            chances = np.zeros(len(groups))
            for at in range(0, len(groups), BATCH):
                part = slice(at, at + BATCH)
                for rows, features, chosen in _choices(groups[part], before[part], earlier[part]):
                    scores = _scores(weights, bias, rows, features)
                    chances[part] += scores[np.arange(len(chosen)), chosen]
                    chances[part] -= np.log(np.einsum("ij->i", np.exp(scores, out=scores)))
            starts = np.cumsum(sizes) - sizes
            text = np.repeat(np.arange(len(sizes)), sizes)
            # Other words are looked up in the table of all counts: once for each text with them.
            pairs, times = np.unique(text[place < 0] * len(words) + codes[place < 0], return_counts=True)
            rare, at = np.unique(pairs % len(words), return_inverse=True)
            hashes = [xxhash.xxh64_intdigest(word, 42) for word in words.take(pa.array(rare)).to_pylist()]
            hashes = np.array(hashes, np.uint64).view(np.int64)[at] if len(rare) else np.empty(0, np.int64)
            offsets = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(words)).astype(np.int32))
            columns = [
                row + np.arange(len(sizes)),
                sizes,
                np.add.reduceat((place >= 0).astype(np.int64), starts),
                np.add.reduceat(log_counts[place], starts),
                np.add.reduceat(chances / np.log(10) - log_sizes[groups], starts),
                pa.ListArray.from_arrays(offsets, pa.array(hashes)),
                pa.ListArray.from_arrays(offsets, pa.array(times)),
            ]
            yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, columns)], schema.names)
            row += len(sizes)

    schema = output_schema(
        docs,
        id_column,
        "row long, n_tokens long, n_known long, log_counts double, score double, hashes array<long>, times array<long>",
    )
    rows = id_and_text(docs, id_column, text_column).mapInArrow(judge, schema).checkpoint()
    rare = rows.select("row", F.explode(F.arrays_zip("hashes", "times")).alias("x"))
    rare = rare.select("row", F.col("x.hashes").alias("hash"), F.col("x.times").alias("times")).join(model.counts, "hash")
    rare = rare.groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_counts")
    )
    log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
    return rows.drop("hashes", "times").join(rare, "row", "left").select(
        id_column,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        log_counts.alias("log_counts"),
        (F.col("score") + log_counts).alias("score"),
    )

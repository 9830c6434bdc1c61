"""Packing documents into training sequences next to documents that share their words.

Documents are first ordered by the terms that tell most about them, by counts in the
whole corpus, so that related ones meet in a shard wherever they stood in the input.
Each shard has a BM25 inverted index over its tokens. A seed document fetches the
unused documents that match it best, and these fill its window one after the other.
What doesn't fit goes on in the next window, as its seed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from wastelens.llm.common import id_and_text, output_schema, text_blocks
from wastelens.llm.tokens import share, tokenizer_definition, word_encoder
from wastelens.session import new_output_dir

WINDOW = 4096
K1, B = 1.2, 0.75
# Most token ids that are searched for matches together; a longer document makes a shard of its own.
SHARD_TOKENS = 1 << 22
# Terms that give a document its place in the order.
TERMS = 4
# Documents looked at for each shard to find where it ends.
SAMPLED = 50


def _entries(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token, document and count for each token of each document, in this order."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    # The narrowest type sorts fastest.
    kind = np.min_scalar_type((int(ids.max(initial=0)) + 1) * len(sizes))
    pairs, counts = np.unique(ids.astype(kind) * kind.type(len(sizes)) + doc.astype(kind), return_counts=True)
    pairs = pairs.astype(np.int64)
    return pairs // len(sizes), pairs % len(sizes), counts


def _weights(counts: np.ndarray, frequency: np.ndarray, documents: int, lengths: np.ndarray) -> np.ndarray:
    """BM25 weights of tokens that `frequency` of the documents have; `lengths` are relative to the mean."""
    idf = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
    return idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths))


def leading_terms(ids: np.ndarray, sizes: np.ndarray, frequency: np.ndarray, documents: int, mean: float) -> np.ndarray:
    """For each document its TERMS tokens of most weight that others have too, the commonest first.

    `frequency` has the number of documents with each token, of `documents` in the whole
    corpus, whose mean size is `mean`. Missing terms are 0, others the token plus 1.
    """
    tokens, doc, counts = _entries(ids, sizes)
    shared = frequency[tokens] > 1
    tokens, doc, counts = tokens[shared], doc[shared], counts[shared]
    weights = _weights(counts, frequency[tokens], documents, sizes[doc] / mean)
    terms = np.zeros((len(sizes), TERMS), np.int64)
    if len(doc):
        # By document, then from the greatest weight down.
        order = np.argsort(doc - weights / (weights.max() + 1), kind="stable")
        rank = np.arange(len(doc)) - np.searchsorted(doc[order], doc[order])
        first = order[rank < TERMS]
        first = first[np.lexsort((tokens[first], -frequency[tokens[first]], doc[first]))]
        terms[doc[first], np.arange(len(first)) - np.searchsorted(doc[first], doc[first])] = tokens[first] + 1
    return terms


def places(keys: list[np.ndarray]) -> np.ndarray:
    """One value for each row of the columns `keys`, which sorts like these whole numbers from 0 on."""
    rows = np.column_stack(keys).astype(">i8", order="C")
    return rows.view(f"S{rows.shape[1] * rows.itemsize}")[:, 0]


def shard_ends(sample: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """The last place of each shard but the last one, so that shards hold about as many tokens.

    `sample` has the places of some documents, `sizes` how many tokens these have.
    """
    order = np.argsort(sample)
    tokens = np.cumsum(sizes[order])
    return sample[order][np.searchsorted(tokens, tokens[-1:] * np.arange(1, shards) / shards)]


class Bm25Index:
    """Inverted index of a shard: for each token, its documents with their BM25 weights."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.documents = len(sizes)
        tokens, self.docs, counts = _entries(ids, sizes)
        self.tokens, self.starts = np.unique(tokens, return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))
        frequency = self.ends - self.starts
        lengths = sizes[self.docs] / sizes.mean()
        self.weights = _weights(counts, np.repeat(frequency, frequency), self.documents, lengths)
        # Each document's tokens that others have too.
        shared = np.flatnonzero(np.repeat(frequency > 1, frequency))
        order = shared[np.argsort(self.docs[shared], kind="stable")]
        self.queries = np.repeat(np.arange(len(self.tokens)), frequency)[order]
        self.query_starts = np.searchsorted(self.docs[order], np.arange(self.documents + 1))

    def keep(self, wanted: np.ndarray) -> None:
        """Forget the entries of all other documents. These can still be seeds."""
        kept = wanted[self.docs]
        places = np.concatenate([[0], np.cumsum(kept)])
        self.starts, self.ends = places[self.starts], places[self.ends]
        self.docs, self.weights = self.docs[kept], self.weights[kept]

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document of the shard for the seed `doc`, by all tokens they share."""
        query = self.queries[self.query_starts[doc] : self.query_starts[doc + 1]]
        if not len(query):
            return np.zeros(self.documents)
        found = [slice(a, b) for a, b in zip(self.starts[query].tolist(), self.ends[query].tolist(), strict=True)]
        return np.bincount(
            np.concatenate([self.docs[x] for x in found]),
            np.concatenate([self.weights[x] for x in found]),
            self.documents,
        )


def pack_shard(ids: np.ndarray, sizes: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each id once.

    All sequences are full, but for the last ids of the shard: they make sequences
    whose lengths are powers of two, so no sequence needs padding.
    """
    index = Bm25Index(ids, sizes)
    unused = np.ones(len(sizes), bool)
    pieces, sequence, offset, next_seed = [], 0, 0, 0
    left = int(sizes.sum())
    limit = window if left >= window else 1 << left.bit_length() - 1
    queue: list[int] = []
    indexed = len(sizes)
    while left:
        if not queue:
            while not unused[next_seed]:
                next_seed += 1
            queue = [next_seed]
        doc = queue.pop(0)
        unused[doc] = False
        start, size = 0, int(sizes[doc])
        seeds = offset == 0
        while start < size:
            length = min(size - start, limit - offset)
            pieces.append((doc, start, length, sequence, offset))
            start, offset, left = start + length, offset + length, left - length
            if offset == limit and left:
                sequence, offset, seeds = sequence + 1, 0, start < size
                limit = window if left >= window else 1 << left.bit_length() - 1
                queue = []
        if seeds and offset:
            # The document opened this window: its best matches follow, as many as may fit.
            ranked = np.flatnonzero(unused)
            if len(ranked) < 0.8 * indexed:
                index.keep(unused)
                indexed = len(ranked)
            ranked = ranked[np.argsort(-index.scores(doc)[ranked], kind="stable")]
            needed = int(np.searchsorted(np.cumsum(sizes[ranked]), limit - offset)) + 1
            queue = ranked[:needed].tolist()
    return pieces


def pack_documents(
    docs: DataFrame,
    window: int = WINDOW,
    tokenizer: str | None = None,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: id, start, length, token_ids, doc_tokens, sequence_id, offset.

    A piece holds `length` ids of a document from its id number `start` on, placed at
    `offset` of its sequence; `token_ids` is binary, little-endian unsigned 32-bit
    numbers. `end_id` follows each document, so a null or empty text is one id.
    Rows with null or repeated ids are packed like any other.
    """
    definition = tokenizer_definition(tokenizer)
    vocabulary = 1 + max(end_id, Tokenizer.from_str(definition).get_vocab_size())
    kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    definition = share(docs.sparkSession, definition)
    rows = id_and_text(docs, id_column, text_column)
    encoded = output_schema(rows, "id", "row long, ids binary, tokens array<int>, docs array<long>, total long")

    def encode(batches):
        """The documents' ids; then, in one more row, how many documents of the task have each token."""
        row, total, found = TaskContext.get().partitionId() << 40, 0, np.zeros(vocabulary, np.int64)
        columns = to_arrow_schema(encoded)
        for block in text_blocks(batches):
            ids, sizes = word_encoder(definition.value).encode(block.column("text"), end_id)
            found += np.bincount(_entries(ids, sizes)[0], minlength=vocabulary)
            parts = [x.tobytes() for x in np.split(ids.astype(kind), np.cumsum(sizes)[:-1])]
            values = [block.column("id"), pa.array(row + np.arange(len(sizes))), pa.array(parts, pa.binary())]
            values += [pa.nulls(len(sizes), field.type) for field in list(columns)[3:]]
            yield pa.RecordBatch.from_arrays(values, schema=columns)
            row, total = row + len(sizes), total + len(ids)
        met = np.flatnonzero(found)
        yield pa.RecordBatch.from_pylist([{"tokens": met, "docs": found[met], "total": total}], columns)

    def shards(batches):
        for block in text_blocks(batches, "ids", SHARD_TOKENS * kind.itemsize):
            ids = np.frombuffer(b"".join(block.column("ids").to_pylist()), kind)
            yield block, ids, pc.binary_length(block.column("ids")).to_numpy().astype(np.int64) // kind.itemsize

    # The row's number comes last, so that documents with the same terms can part.
    key = [*(f"term{n}" for n in range(TERMS)), "row"]

    def order(ends, batches):
        frequency, documents, mean = counts.value
        for block, ids, sizes in shards(batches):
            keys = [*leading_terms(ids, sizes, frequency, documents, mean).T, block.column("row").to_numpy()]
            columns = [block.column("id"), block.column("ids"), *keys, np.searchsorted(ends.value, places(keys))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "ids", *key, "shard"])

    def pack(batches):
        sequences = TaskContext.get().partitionId() << 40
        for block, ids, sizes in shards(batches):
            pieces = np.array(pack_shard(ids, sizes, window))
            doc, start, length, sequence, offset = pieces.T
            first = (np.cumsum(sizes) - sizes)[doc] + start
            ids = ids.astype("<u4")
            tokens = [ids[a : a + n].tobytes() for a, n in zip(first, length, strict=True)]
            columns = [start, length, pa.array(tokens, pa.binary()), sizes[doc], sequences + sequence, offset]
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(doc)), *map(pa.array, columns)], schema.names
            )
            sequences += int(sequence[-1]) + 1

    path = new_output_dir(docs.sparkSession, "token-ids")
    rows.mapInArrow(encode, encoded).write.parquet(path)
    written = docs.sparkSession.read.schema(encoded).parquet(path)
    tasks = written.where("total IS NOT NULL")
    met = tasks.select(F.inline(F.arrays_zip("tokens", "docs"))).groupBy("tokens").agg(F.sum("docs").alias("docs")).toPandas()
    frequency = np.zeros(vocabulary, np.int64)
    frequency[met["tokens"].to_numpy(int)] = met["docs"]
    # Every document has an end.
    documents, total = int(frequency[end_id]), tasks.agg(F.sum("total")).first()[0] or 0
    counts = share(docs.sparkSession, (frequency, documents, total / max(documents, 1)))
    rows = written.where("ids IS NOT NULL").select("id", "row", "ids")
    ordered = output_schema(rows, "id", ", ".join(["ids binary", *(f"{name} long" for name in key), "shard long"]))
    # Of half a shard on average, few are over its limit.
    number, ends = 1 + 2 * total // SHARD_TOKENS, np.empty(0, "S")
    if number > 1:
        # Where shards end is found from a sample, so that all other documents are ordered only once.
        sample = rows.sample(min(1.0, SAMPLED * number / documents), seed=1)
        sample = sample.mapInArrow(partial(order, share(docs.sparkSession, ends)), ordered)
        sample = sample.select(*key, F.octet_length("ids").alias("size")).toArrow()
        ends = shard_ends(places([sample[name].to_numpy() for name in key]), sample["size"].to_numpy(), number)
    rows = rows.mapInArrow(partial(order, share(docs.sparkSession, ends)), ordered)
    rows = rows.repartitionById(number, F.col("shard").cast("int")).sortWithinPartitions(*key)
    schema = output_schema(
        docs,
        id_column,
        "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return rows.select("id", "ids").mapInArrow(pack, schema)

"""Token ids on disk, compressed with one canonical Huffman code for the whole corpus.

A folder written here holds two Parquet tables:

* `code`: one row per token id, with the length of its code word (at most 16 bits);
* `blocks`: runs of whole documents in ascending id order. A block has the ids and
  lengths of its documents, the code words as one bit string, and the bit offset of
  every 256th token, from which a reader decodes all stretches of the block at once.

Every block can be decoded on its own.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from wastelens.llm.common import id_and_text, output_schema, text_blocks
from wastelens.llm.tokens import share, tokenizer_definition, word_encoder
from wastelens.session import new_output_dir

MAX_CODE_BITS = 16
CHECKPOINT_TOKENS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Best code length for each symbol within `max_bits` (package-merge); 0 for counts of 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        by_weight = np.argsort(items, kind="stable")
        levels.append(by_weight < len(weights))
        items = items[by_weight][: len(items) // 2 * 2]
        packages = items.reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(weights) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:chosen].sum())
        lengths[order[:symbols]] += 1
        chosen = 2 * (chosen - symbols)
    return lengths


class Code:
    """The canonical code of given lengths: shorter code words first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        width = 1 << (MAX_CODE_BITS - lengths[order])
        self.words = np.zeros(len(lengths), np.int64)
        self.words[order] = (np.cumsum(width) - width) >> (MAX_CODE_BITS - lengths[order])
        # What any next 16 bits stand for.
        self.symbols = np.zeros(1 << MAX_CODE_BITS, np.uint32)
        self.symbols[: width.sum()] = np.repeat(order, width)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string of `ids` and the bit offset of every 256th of them."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        at = starts >> 3
        # A code word begins within a byte and ends within the next two.
        spread = self.words[ids] << (24 - bits - (starts & 7))
        size = int(ends[-1] + 7 >> 3) + 2 if len(ids) else 2
        data = np.bincount(at, spread >> 16, size)
        data[1:] += np.bincount(at, spread >> 8 & 255, size)[:-1]
        data[2:] += np.bincount(at, spread & 255, size)[:-2]
        return data.astype(np.uint8).tobytes(), starts[::CHECKPOINT_TOKENS]

    def unpack(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The `count` ids of a bit string; each step decodes one id after every checkpoint."""
        octets = np.frombuffer(data + b"\0\0", np.uint8).astype(np.int64)
        ahead = octets[:-2] << 16 | octets[1:-1] << 8 | octets[2:]
        at = checkpoints.astype(np.int64)
        ids = np.empty((CHECKPOINT_TOKENS, len(at)), np.uint32)
        for row in ids:
            row[:] = self.symbols[ahead.take(at >> 3, mode="clip") >> (8 - (at & 7)) & 0xFFFF]
            at += self.lengths[row]
        return ids.T.reshape(-1)[:count]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text and write the ids under `path`, a folder that doesn't exist yet.

    For vocabularies of up to 65,536 ids. `end_id` follows each document; a null or
    empty text has that id alone. Documents with a null id come first, and rows with
    equal ids follow each other.
    """
    spark = docs.sparkSession
    definition = share(spark, tokenizer_definition(tokenizer))
    texts = id_and_text(docs, id_column, text_column)
    block_columns = StructType(
        [
            *StructType.fromDDL("part int, block int, first long").fields,
            StructField("ids", ArrayType(texts.schema["id"].dataType)),
            *StructType.fromDDL("lengths array<long>, data binary, checkpoints binary").fields,
        ]
    )
    arrow_columns = to_arrow_schema(block_columns)

    def tokenize(batches):
        part, first = TaskContext.get().partitionId(), 0
        for number, block in enumerate(text_blocks(batches)):
            ids, sizes = word_encoder(definition.value).encode(block.column("text"), end_id)
            row = [part, number, first, block.column("id").to_pylist(), sizes.tolist()]
            row += [ids.astype(np.uint16).tobytes(), None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, arrow_columns.types, strict=True)],
                schema=arrow_columns,
            )
            first += len(ids)

    def count(batches):
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for data in batch.column("data"):
                counts += np.bincount(np.frombuffer(data.as_buffer(), np.uint16), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    # The code needs the counts of all ids, so these are kept in between.
    staged = new_output_dir(spark, "token-ids")
    # The text's hash lets a partition end between rows of one id.
    ordered = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie")
    ordered = ordered.sortWithinPartitions("id", "tie").select("id", "text")
    ordered.mapInArrow(tokenize, block_columns).write.option("compression", "zstd").parquet(staged)
    blocks = spark.read.schema(block_columns).parquet(staged)

    # At most one row per token id of the vocabulary.
    totals = blocks.select("data").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    totals = totals.toPandas()
    counts = np.zeros(1 << 16, np.int64)
    counts[totals["token"]] = totals["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame(
        [(int(token), int(lengths[token])) for token in np.flatnonzero(lengths)], "token long, bits int"
    ).coalesce(1).write.parquet(os.path.join(path, "code"))
    code = share(spark, lengths)

    def compress(batches):
        huffman = Code(code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                data, checkpoints = huffman.pack(np.frombuffer(block.column("data")[0].as_buffer(), np.uint16))
                packed = [pa.array([data], pa.binary()), pa.array([checkpoints.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays([*block.columns[:-2], *packed], block.schema.names)

    blocks.mapInArrow(compress, block_columns).write.parquet(os.path.join(path, "blocks"))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Read back a folder of `write_token_files`: id, start, token_ids.

    `start` counts the ids of all documents before this one; `token_ids` is binary,
    little-endian unsigned 32-bit numbers.
    """
    # One row per token id of the vocabulary.
    table = spark.read.parquet(os.path.join(path, "code")).toPandas()
    lengths = np.zeros(1 << 16, np.int64)
    lengths[table["token"]] = table["bits"]
    code = share(spark, lengths)
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    # One row per written file.
    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("size")
    )
    before = sizes.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")
    )
    placed = blocks.join(F.broadcast(before), "part").withColumn("first", F.col("first") + F.col("before"))

    def decode(batches):
        huffman = Code(code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                sizes = block.column("lengths").flatten().to_numpy()
                ends = np.cumsum(sizes)
                checkpoints = np.frombuffer(block.column("checkpoints")[0].as_py(), np.int64)
                ids = huffman.unpack(block.column("data")[0].as_py(), checkpoints, int(ends[-1])).astype("<u4")
                starts = ends - sizes
                tokens = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("ids").flatten(),
                        pa.array(starts + block.column("first")[0].as_py()),
                        pa.array(tokens, pa.binary()),
                    ],
                    [id_column, "start", "token_ids"],
                )

    ids = blocks.select(F.explode("ids").alias(id_column))
    return placed.select("first", "ids", "lengths", "data", "checkpoints").mapInArrow(
        decode, output_schema(ids, id_column, "start long, token_ids binary")
    )

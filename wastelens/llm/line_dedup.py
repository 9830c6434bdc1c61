"""Removing lines that many documents share, with an index that takes documents in and out.

The index has two parts, both sharded by the lines' keys:

* an exact table of reference counts: in how many documents each line stands;
* a cuckoo filter per shard that holds the lines standing in enough documents to go.

A document's lines ask the filters first. Few other lines pass, and those that do
are checked against the counts. Counts go down again and cuckoo filters forget
single keys, so deleting documents restores the lines that they had made common.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.llm.common import content_key, text_blocks
from wastelens.llm.tokens import share

# A filter is a stack of tables of this size; another is added when the last one is full.
BUCKETS, SLOTS = 1 << 14, 4
MAX_MOVES = 500
# Common lines per shard when the index is made.
SHARD_KEYS = 50_000
# Filters that a task holds at once; more of them are asked in several rounds.
SHARDS_PER_ROUND = 512


class CuckooFilter:
    """Set of 16-byte keys that forgets single keys; it never misses a key that it holds."""

    def __init__(self, data: bytes = b""):
        self.tables = np.frombuffer(data, np.uint16).reshape(-1, BUCKETS, SLOTS).copy()

    @staticmethod
    def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both buckets and the mark of each key."""
        half = keys.reshape(-1, 2)[:, 0]
        marks = (half >> 48 | 1).astype(np.int64)
        first = (half & (BUCKETS - 1)).astype(np.int64)
        return first, first ^ CuckooFilter._step(marks), marks

    @staticmethod
    def _step(mark):
        return mark * 0x9E3779B1 >> 12 & (BUCKETS - 1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        first, second, marks = self._places(keys)
        found = np.zeros(len(marks), bool)
        for table in self.tables:
            for bucket in (first, second):
                found |= (table[bucket] == marks[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        for first, second, mark in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            bucket = first
            for move in range(MAX_MOVES if len(self.tables) else 0):
                slots = self.tables[-1][bucket]
                free = np.flatnonzero(slots == 0)
                if len(free):
                    slots[free[0]] = mark
                    break
                if move == 0:
                    bucket = second
                    continue
                # Take the place of another mark, which moves to its other bucket.
                slot = move % SLOTS
                mark, slots[slot] = int(slots[slot]), mark
                bucket ^= self._step(mark)
            else:
                self.tables = np.concatenate([self.tables, np.zeros((1, BUCKETS, SLOTS), np.uint16)])
                self.tables[-1][bucket][0] = mark

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that are held."""
        for first, second, mark in zip(*self._places(keys), strict=True):
            for table in self.tables[::-1]:
                bucket = first if (table[first] == mark).any() else second
                slots = np.flatnonzero(table[bucket] == mark)
                if len(slots):
                    table[bucket][slots[0]] = 0
                    break


def _document_lines(docs: DataFrame, text_column: str, *key) -> DataFrame:
    """doc, line (16-byte key), at: the numbers of a document's lines with that key.

    A line's key disregards white space at its ends and the case of A-Z. Lines of
    nothing else have none, so they are never dropped.
    """

    def lines(batches):
        for block in text_blocks(batches):
            doc, keys, at = [], [], []
            for row, text in enumerate(block.column("text").to_pylist()):
                found: dict[bytes, list[int]] = {}
                for number, line in enumerate(text.encode().lower().split(b"\n")):
                    if line := line.strip():
                        found.setdefault(xxhash.xxh3_128_digest(line), []).append(number)
                doc += [row] * len(found)
                keys += found.keys()
                at += found.values()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc").take(pa.array(doc, pa.int64())), pa.array(keys, pa.binary()), pa.array(at, pa.list_(pa.int32()))],
                ["doc", "line", "at"],
            )

    doc = key[0] if key else F.lit(0).cast("long")
    texts = docs.where(F.col(text_column) != "").select(doc.alias("doc"), F.col(text_column).alias("text"))
    return texts.mapInArrow(lines, "doc long, line binary, at array<int>")


def _as_keys(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)


@dataclass(frozen=True)
class LineIndex:
    """counts: line, n; filters: shard, data. Lines in `min_documents` or more are common."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int

    @classmethod
    def build(cls, docs: DataFrame, min_documents: int = 10, text_column: str = "text") -> LineIndex:
        """Index of `docs`. Each row counts as a document, also where ids repeat or are null."""
        spark = docs.sparkSession
        counts = _document_lines(docs, text_column).groupBy("line").agg(F.count("*").alias("n")).checkpoint()
        common = counts.where(F.col("n") >= min_documents)
        shards = common.count() // SHARD_KEYS + 1
        empty = cls(counts, spark.createDataFrame([], "shard int, data binary"), shards, min_documents)
        return empty._with(counts, common.select("line", F.lit(True).alias("add")))

    def _shard(self):
        return F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int")

    def _with(self, counts: DataFrame, changes: DataFrame) -> LineIndex:
        """The index with new counts; `changes` (line, add) enter or leave the filters."""

        def change(lines: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            shard = int((lines if len(lines) else old)["shard"].iloc[0])
            held = CuckooFilter(old["data"].iloc[0] if len(old) else b"")
            if len(lines):
                held.remove(_as_keys(lines["line"][~lines["add"]]))
                held.add(_as_keys(lines["line"][lines["add"]]))
            return pd.DataFrame({"shard": [shard], "data": [held.tables.tobytes()]})

        lines = changes.withColumn("shard", self._shard()).groupBy("shard")
        filters = lines.cogroup(self.filters.groupBy("shard")).applyInPandas(change, "shard int, data binary")
        return replace(self, counts=counts, filters=filters.checkpoint())

    def _changed(self, docs: DataFrame, text_column: str, sign: int) -> LineIndex:
        new = _document_lines(docs, text_column).groupBy("line").agg((sign * F.count("*")).alias("n"))
        both = self.counts.withColumn("before", F.col("n")).unionByName(new.withColumn("before", F.lit(0).cast("long")))
        both = both.groupBy("line").agg(F.sum("n").alias("n"), F.sum("before").alias("before")).checkpoint()
        add = F.col("n") >= self.min_documents
        changes = both.where(add != (F.col("before") >= self.min_documents)).select("line", add.alias("add"))
        return self._with(both.where("n > 0").select("line", "n"), changes)

    def insert(self, docs: DataFrame, text_column: str = "text") -> LineIndex:
        """The index with further documents."""
        return self._changed(docs, text_column, 1)

    def delete(self, docs: DataFrame, text_column: str = "text") -> LineIndex:
        """The index without `docs`, which were inserted before, with the same texts."""
        return self._changed(docs, text_column, -1)

    def _common_lines(self, lines: DataFrame) -> DataFrame:
        """The rows of `lines` whose line is common: filters first, then the exact counts."""
        spark = lines.sparkSession
        rounds = range(0, self.shards, SHARDS_PER_ROUND)
        lines = lines.withColumn("shard", self._shard())
        if len(rounds) > 1:
            lines = lines.checkpoint()
        passed = None
        for first in rounds:
            these = F.col("shard").between(first, first + SHARDS_PER_ROUND - 1)
            held = share(spark, {row.shard: bytes(row.data) for row in self.filters.where(these).collect()})

            def ask(batches, held=held):
                filters = {shard: CuckooFilter(data) for shard, data in held.value.items()}
                for batch in batches:
                    shard = batch.column("shard").to_numpy()
                    found = np.zeros(len(shard), bool)
                    for number in np.unique(shard):
                        at = np.flatnonzero(shard == number)
                        if number in filters:
                            found[at] = filters[number].holds(_as_keys(batch.column("line").take(pa.array(at)).to_pylist()))
                    yield batch.filter(pa.array(found))

            part = lines.where(these).mapInArrow(ask, lines.schema)
            passed = part if passed is None else passed.unionByName(part)
        return passed.join(self.counts.where(F.col("n") >= self.min_documents), "line", "left_semi")

    def clean(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """`doc` (the whole input row), n_lines, n_dropped, kept: the text without common lines.

        A null or empty text is one empty line, which stays. Where every line goes,
        the kept text is empty.
        """
        key = content_key(id_column, text_column)
        common = self._common_lines(_document_lines(docs, text_column, key))
        dropped = common.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("dropped"))
        rows = docs.select(F.struct("*").alias("row"), key.alias("doc")).join(dropped, "doc", "left")
        text = F.coalesce(F.col("row")[text_column], F.lit(""))
        rows = rows.select("row", "dropped", text.alias("text"), F.split(text, "\n", -1).alias("lines"))
        left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
        kept = F.array_join(F.transform(left, lambda at: F.col("lines")[at]), "\n")
        return rows.select(
            F.col("row").alias("doc"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept"),
        )

"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact integer inner products. The components of several candidates are shifted
to be positive and laid side by side in one wide integer, far enough apart that sums of
products never touch. One multiplication by an anchor's component then serves all of
them, and their scores are cut out of the sum. The wide integers stay below 2^53, so that
matrix products of float64 numbers compute them exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wastelens.llm.common import return_free_memory
from wastelens.llm.vectors import integer_matrix, is_usable

# Rows of a block of candidates and of a block of anchors. All scores of two blocks are held at once.
CANDIDATES = 4096
ANCHORS = 1024
# Candidates and anchors that a task gets, at least, where there are as many.
TASK_CANDIDATES = 1 << 16
TASK_ANCHORS = 1 << 16


class Fields(NamedTuple):
    """How candidates share a wide integer: the number of components, the least and the greatest one."""

    width: int
    low: int
    high: int

    @property
    def bits(self) -> int:
        """Bits that hold any sum of products of shifted components."""
        return max(1, (self.width * (self.high - self.low) ** 2).bit_length())

    @property
    def count(self) -> int:
        """Candidates in each wide integer."""
        return 53 // self.bits

    def pack(self, candidates: np.ndarray) -> np.ndarray:
        """Wide integers: a row for each group of `count` candidates."""
        groups = -(-len(candidates) // self.count)
        shifted = np.zeros((groups * self.count, self.width), np.int64)
        shifted[: len(candidates)] = candidates - self.low
        places = 1 << (self.bits * np.arange(self.count, dtype=np.int64))
        return (shifted.reshape(groups, self.count, self.width) * places[:, None]).sum(axis=1).astype(np.float64)

    def scores(self, anchors: np.ndarray, packed: np.ndarray, candidate_sums: np.ndarray) -> np.ndarray:
        """Inner products of all anchors with all candidates, whose components add up to `candidate_sums`."""
        wide = ((anchors - self.low).astype(np.float64) @ packed.T).astype(np.int64)
        cut = np.empty((*wide.shape, self.count), np.int64)
        for place in range(self.count):
            cut[:, :, place] = (wide >> (self.bits * place)) & ((1 << self.bits) - 1)
        scores = cut.reshape(len(anchors), -1)[:, : len(candidate_sums)]
        # (a - low)(c - low) = ac - low(a + c) + low^2, for each component.
        shift = self.low * anchors.sum(axis=1) - self.width * self.low**2
        return scores + shift[:, None] + self.low * candidate_sums


def highest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `count` highest allowed scores of each row; of equal ones, the first columns."""
    if allowed.shape[1] > count:
        masked = np.where(allowed, scores, np.iinfo(np.int64).min)
        least = np.partition(masked, -count, axis=1)[:, -count, None]
        above, equal = masked > least, allowed & (masked == least)
        allowed = above | equal & (equal.cumsum(axis=1) <= count - above.sum(axis=1, keepdims=True))
    return np.nonzero(allowed)


def _blocks(rows: DataFrame, fields: Fields, scale: float, size: int, tasks: int, packed: bool) -> DataFrame:
    """The rows in blocks of up to `size`, in the order of their ids: ids, labels, components and their sums."""
    # The first row of those that share an id.
    rows = rows.repartition(tasks, "id").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    # Few partitions with whole blocks, however many the shuffle made: each meets each of the other side.
    rows = rows.select("id", "row.label", "row.vector").coalesce(tasks).sortWithinPartitions("id")
    schema = StructType.fromDDL("ids array<long>, labels array<string>, components binary, sums array<long>")
    columns = to_arrow_schema(schema)

    def build(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                block = batch.slice(start, size)
                matrix = integer_matrix(block.column("vector"), fields.width, scale)
                components = fields.pack(matrix) if packed else matrix
                lists = [pa.ListArray.from_arrays([0, len(block)], v) for v in (*block.columns[:2], pa.array(matrix.sum(axis=1)))]
                yield pa.record_batch([lists[0], lists[1], pa.array([components.tobytes()]), lists[2]], schema=columns)
        return_free_memory()

    return rows.mapInArrow(build, schema).withColumn("block", F.monotonically_increasing_id()).checkpoint()


def _pairs(anchors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each block of anchors beside each block of candidates."""
    sides = [side.select([F.col(c).alias(f"{name}_{c}") for c in side.columns]) for name, side in (("a", anchors), ("c", candidates))]
    return sides[1].crossJoin(sides[0])


def _scored(row: dict, fields: Fields) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor ids, candidate ids, scores, and whether the labels are the same."""
    anchors = np.frombuffer(row["a_components"].as_buffer(), np.int64).reshape(-1, fields.width)
    packed = np.frombuffer(row["c_components"].as_buffer(), np.float64).reshape(-1, fields.width)
    labels = row["a_labels"].values.dictionary_encode()
    of = pc.fill_null(pc.index_in(row["c_labels"].values, value_set=labels.dictionary), -1).to_numpy()
    scores = fields.scores(anchors, packed, row["c_sums"].values.to_numpy())
    return row["a_ids"].values.to_numpy(), row["c_ids"].values.to_numpy(), scores, labels.indices.to_numpy()[:, None] == of


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score almost as high.

    Positives are the other rows of the anchor's label with the highest scores. Negatives
    have another label and score between `least_percent` of the positive's score and that
    score. Ties go to smaller ids. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    All rows are candidates, except those whose id, label or vector is null or holds null or
    non-finite components. Of rows that share an id, the first by label and vector takes part. Shorter
    vectors count as filled up with zeros. An empty table gives no rows.
    """
    label, vector = F.col(label_column).cast("string"), F.col(vector_column)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), label.alias("label"), vector.alias("vector"), is_anchor.alias("is_anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector")))
    ends = [F.floor(scale * end("vector").cast("double")) for end in (F.array_min, F.array_max)]
    size = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.min(F.least(ends[0], F.lit(0))), F.max(F.greatest(ends[1], F.lit(0)))
    ).first()
    fields = Fields(size[2] or 1, int(size[3] or 0), int(size[4] or 0))
    if not fields.count:
        raise ValueError("scores of these vectors may exceed 2^53; choose a smaller scale")

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    candidates = _blocks(rows, fields, scale, CANDIDATES, max(cores, size[0] // TASK_CANDIDATES), packed=True)
    anchors = _blocks(rows.where("is_anchor"), fields, scale, ANCHORS, 1 + size[1] // TASK_ANCHORS, packed=False)

    found = StructType.fromDDL("block long, anchor long, id long, score long")
    found_columns = to_arrow_schema(found)

    def find_positives(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                row = {name: batch.column(name)[row] for name in batch.schema.names}
                anchor_ids, ids, scores, same = _scored(row, fields)
                anchor, candidate = highest(scores, same & (anchor_ids[:, None] != ids), positives)
                block = np.full(len(anchor), row["a_block"].as_py())
                yield pa.record_batch([block, anchor_ids[anchor], ids[candidate], scores[anchor, candidate]], schema=found_columns)
        return_free_memory()

    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = _pairs(anchors, candidates).mapInArrow(find_positives, found).withColumn("rank", F.row_number().over(first))
    # The positives of a block's anchors.
    best = best.where(F.col("rank") <= positives).groupBy("block").agg(F.collect_list(F.struct("anchor", "id", "score")).alias("positives"))

    matches = StructType.fromDDL("anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    match_columns = to_arrow_schema(matches)

    def find_negatives(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                row = {name: batch.column(name)[row] for name in batch.schema.names}
                anchor_ids, ids, scores, same = _scored(row, fields)
                anchor, positive, score = (column.to_numpy() for column in row["a_positives"].values.flatten())
                at = np.searchsorted(anchor_ids, anchor)
                order = np.argsort(at, kind="stable")
                turn = np.arange(len(at)) - np.searchsorted(at[order], at[order])
                # One positive of each anchor after the other.
                for each in range(positives):
                    own = order[turn == each]
                    limit, rows = score[own][:, None], at[own]
                    near = ~same[rows] & (100 * scores[rows] >= least_percent * limit) & (scores[rows] <= limit)
                    of, negative = highest(scores[rows], near, negatives)
                    values = [anchor[own][of], positive[own][of], score[own][of], ids[negative], scores[rows[of], negative]]
                    yield pa.record_batch(values, schema=match_columns)
        return_free_memory()

    nearest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    with_positives = anchors.join(best, "block")
    rows = _pairs(with_positives, candidates).mapInArrow(find_negatives, matches).withColumn("rank", F.row_number().over(nearest))
    return rows.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is exact. Components are integers, which are cut into limbs so small that
the float64 matrix products of limbs stay below 2^53; the products add up in 64-bit integers.
So results don't depend on how rows are dealt over tasks, or on the machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wastelens.llm.common import return_free_memory
from wastelens.llm.vectors import integer_matrix, is_usable

# Rows that are compared with a codebook at once.
BLOCK_ROWS = 4096


def _limbs(matrix: np.ndarray, bits: int) -> list[np.ndarray]:
    """Matrices of numbers below 2^bits in size that add up to `matrix`, each shifted by `bits` more."""
    limbs = []
    while True:
        if np.abs(matrix).max(initial=0) < 1 << bits:
            return [*limbs, matrix.astype(np.float64)]
        limbs.append((matrix & ((1 << bits) - 1)).astype(np.float64))
        matrix = matrix >> bits


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot products of all rows of `a` with all rows of `b`, both of 64-bit integers."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(_limbs(a, bits)):
        for j, right in enumerate(_limbs(b, bits)):
            total += (left @ right.T).astype(np.int64) << (bits * (i + j))
    return total


def _nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries for each row, and its squared distance."""
    distances = (entries**2).sum(axis=1) - 2 * exact_products(rows, entries)
    codes = distances.argmin(axis=1)
    return codes, distances[np.arange(len(rows)), codes] + (rows**2).sum(axis=1)


class VectorCoder:
    """Codebooks for vectors of one table: `codebooks` has one matrix of integer entries for each part."""

    def __init__(self, codebooks: np.ndarray, scale: float):
        self.codebooks, self.scale = codebooks, scale

    @classmethod
    def train(
        cls,
        vectors: DataFrame,
        parts: int = 4,
        entries: int = 256,
        rounds: int = 4,
        scale: float = 1024,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> VectorCoder:
        """Start from the vectors with the smallest ids, and move each entry to the mean of its parts.

        All vectors take part in each round, except null ones and those with null or
        non-finite components. Means are rounded down; unused entries stay. Shorter vectors
        count as filled up with zeros. Without usable vectors, the codebooks are empty.
        """
        column = F.col(vector_column)
        rows = vectors.select(F.col(id_column).alias("id"), column.alias("vector")).where(is_usable(column))
        width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
        width = -(-width // parts)
        first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
        start = integer_matrix(first["vector"].combine_chunks(), parts * width, scale)
        coder = cls(start.reshape(len(start), parts, width).swapaxes(0, 1), scale)
        for _ in range(rounds if len(start) else 0):
            coder = cls(coder._moved(rows.select("vector")), scale)
        return coder

    def _parts(self, vectors: pa.ListArray):
        """The vectors' integer components, part by part."""
        parts, _, width = self.codebooks.shape
        return integer_matrix(vectors, parts * width, self.scale).reshape(len(vectors), parts, width).swapaxes(0, 1)

    def _moved(self, rows: DataFrame) -> np.ndarray:
        """The codebooks with each entry at the mean of the parts nearest to it."""
        schema = StructType.fromDDL("part int, entry int, number long, sums array<long>")
        columns = to_arrow_schema(schema)
        parts, entries, width = self.codebooks.shape

        def add_up(batches):
            number, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    block = self._parts(batch.column("vector").slice(start, BLOCK_ROWS))
                    for part, own in enumerate(block):
                        codes, _ = _nearest(own, self.codebooks[part])
                        order = np.argsort(codes, kind="stable")
                        used, first = np.unique(codes[order], return_index=True)
                        sums[part, used] += np.add.reduceat(own[order], first)
                        number[part] += np.bincount(codes, minlength=entries)
            part, entry = np.nonzero(number)
            if len(part):
                yield pa.record_batch([part, entry, number[part, entry], list(sums[part, entry])], schema=columns)
            return_free_memory()

        totals = rows.mapInArrow(add_up, schema).groupBy("part", "entry")
        # One row for each entry, however many vectors there are.
        found = totals.agg(F.sum("number"), F.array(*[F.sum(F.col("sums")[n]) for n in range(width)])).collect()
        moved = self.codebooks.copy()
        for part, entry, number, sums in found:
            moved[part, entry] = np.array(sums, np.int64) // number
        return moved

    def encode(
        self, vectors: DataFrame, carry: tuple[str, ...] = (), id_column: str = "vec_id", vector_column: str = "embedding"
    ) -> DataFrame:
        """Each usable vector's id, the columns named in `carry`, its code and its error.

        code: the entries' numbers in the order of the parts, in two hexadecimal digits each
        (more for codebooks of over 256 entries); error: the squared distance to the entries.
        Repeated rows are coded like any others.
        """
        kept = [id_column, *carry]
        rows = vectors.where(is_usable(F.col(vector_column))).select(*kept, F.col(vector_column).alias("vector to code"))
        schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL("code string, error long").fields])
        columns = to_arrow_schema(schema)
        digits = max(2, len(f"{max(0, self.codebooks.shape[1] - 1):x}"))

        def code(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    block = batch.slice(start, BLOCK_ROWS)
                    parts = self._parts(block.column(len(kept)))
                    found = [_nearest(own, book) for own, book in zip(parts, self.codebooks, strict=True)]
                    numbers = zip(*[codes.tolist() for codes, _ in found], strict=True)
                    codes = ["".join(f"{number:0{digits}x}" for number in row) for row in numbers]
                    error = sum(errors for _, errors in found)
                    yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(codes), pa.array(error)], schema=columns)
            return_free_memory()

        return rows.mapInArrow(code, schema)

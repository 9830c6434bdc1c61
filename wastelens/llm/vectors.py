"""Embedding vectors as matrices of exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components must stay below this size, so that sums of their products fit 64 bits.
LIMIT = 1 << 26


def is_usable(vector: Column) -> Column:
    """Whether a vector exists and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def integer_matrix(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of all components, one row for each usable vector; missing components count as 0."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    if len(values) and np.abs(values).max() >= LIMIT:
        raise ValueError(f"vector components times {scale} must stay below {LIMIT}")
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix

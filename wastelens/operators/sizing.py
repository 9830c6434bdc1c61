"""Join helpers that decide on broadcasting from a measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DecimalType, MapType, StringType, StructType

# Largest row count a side may have to be copied to every executor.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
# Largest measured size, in bytes, of a side copied to every executor.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values, an upper bound for fixed-width values: UTF-8
    length plus 4 per text or binary value, the JSON text of nested values,
    16 per decimal and 8 per other value."""
    parts = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        kind = field.dataType
        if isinstance(kind, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(4))
        elif isinstance(kind, (ArrayType, MapType, StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(col)), F.lit(0)) + F.lit(4))
        elif isinstance(kind, DecimalType):
            parts.append(F.lit(16))
        else:
            parts.append(F.lit(8))
    total = F.lit(0).cast("bigint")
    for part in parts:
        total = total + part
    return total


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """`df` marked for broadcast when it holds at most `max_rows` rows and `max_bytes`
    bytes of values, else unchanged.

    The table is stored (a checkpoint) and measured first, rows and bytes in
    one pass, so the decision rests on its actual size (long text values
    count in full) and the measuring work is reused by the join. Beyond either
    limit the join stays a shuffle join, where adaptive execution splits
    skewed keys.
    """
    kept = df.checkpoint()
    size = kept.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(kept)).alias("bytes")).first()
    rows, nbytes = size["rows"], size["bytes"] or 0
    return F.broadcast(kept) if rows <= max_rows and nbytes <= max_bytes else kept

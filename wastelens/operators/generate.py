"""Seeded, distributed synthetic waste records.

Row i's values are functions of (seed, column, i) only: each draw hashes the
three with xxhash64 and reduces it modulo the domain size. Rows are therefore
the same under any partitioning and any number of executors, and a table of
any size is generated in parallel by `spark.range` without touching the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.functions.labels import assigned_loss_reason, derived_waste_type
from wastelens.schema import (
    GENERATOR_EMPLOYEES,
    GENERATOR_FIRST_STORE,
    GENERATOR_FOOD_CATEGORIES,
    GENERATOR_MAX_QUANTITY,
    GENERATOR_PRE_CONSUMER_REASONS,
    GENERATOR_STORES,
    GENERATOR_YEARS,
    RECORD_COLUMNS,
)

_MONTHS_WITH_31_DAYS = (1, 3, 5, 7, 8, 10, 12)
# Rows per generated partition when the caller names no partition count (about 300 MB as CSV).
ROWS_PER_PARTITION = 4_000_000


def _draw(seed: int, field: str, size: Column | int) -> Column:
    """Uniform INT in 0..size-1 for this row, from (seed, field, id)."""
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(field), F.col("id"))
    size_col = size if isinstance(size, Column) else F.lit(int(size)).cast("bigint")
    return F.pmod(h, size_col.cast("bigint")).cast("int")


def _pick(values: tuple[str, ...], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw + 1)


def generate_records(spark: SparkSession, n: int, seed: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Exactly `n` synthetic records in the record model's domains.

    Month 1-12; day 1 to the month's length with February always reaching 29;
    year 2020 or 2021; unpadded hour 0-23, minute and second 0-59; one of six
    employees, stores 100-105, one of fifteen categories; the waste type follows
    the category and post-consumer rows get 'Customer Meal Disposal'; 1 to 320
    ounces.

    Without `num_partitions`, the rows are spread over enough partitions that
    none holds more than ROWS_PER_PARTITION, and over at least the cluster's
    default parallelism.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    if not num_partitions:
        wanted = -(-n // ROWS_PER_PARTITION)
        num_partitions = max(spark.sparkContext.defaultParallelism, wanted, 1)
    ids = spark.range(0, n, numPartitions=num_partitions)
    month = _draw(seed, "month", 12) + 1
    days = (
        F.when(month.isin(*_MONTHS_WITH_31_DAYS), F.lit(31)).when(month == 2, F.lit(29)).otherwise(F.lit(30))
    )
    day = _draw(seed, "day", days) + 1
    year = _draw(seed, "year", len(GENERATOR_YEARS)) + GENERATOR_YEARS[0]
    timestamp = F.format_string(
        "%02d/%02d/%d %d:%d:%d",
        month,
        day,
        year,
        _draw(seed, "hour", 24),
        _draw(seed, "minute", 60),
        _draw(seed, "second", 60),
    )
    category = _pick(GENERATOR_FOOD_CATEGORIES, _draw(seed, "food", len(GENERATOR_FOOD_CATEGORIES)))
    reason = _pick(GENERATOR_PRE_CONSUMER_REASONS, _draw(seed, "reason", len(GENERATOR_PRE_CONSUMER_REASONS)))
    base = ids.select(
        "id",
        timestamp.alias("timestamp"),
        _pick(GENERATOR_EMPLOYEES, _draw(seed, "employee", len(GENERATOR_EMPLOYEES))).alias("recordedBy"),
        (_draw(seed, "store", GENERATOR_STORES) + GENERATOR_FIRST_STORE).alias("storeId"),
        category.alias("foodCategory"),
        reason.alias("drawnReason"),
        (_draw(seed, "quantity", GENERATOR_MAX_QUANTITY) + 1).alias("quantity"),
    )
    typed = base.withColumn("wasteType", derived_waste_type("foodCategory"))
    typed = typed.withColumn("lossReason", assigned_loss_reason("wasteType", "drawnReason"))
    return typed.select(*RECORD_COLUMNS)

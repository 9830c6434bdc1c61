"""Per-store and per-employee views of the waste records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.operators.filters import with_period
from wastelens.schema import POST_CONSUMER, PRE_CONSUMER


def _sum_where(condition) -> F.Column:
    return F.sum(F.when(condition, F.col("quantity"))).cast("bigint")


def store_waste_totals(records: DataFrame) -> DataFrame:
    """Records and ounces of pre-consumer, post-consumer, other and all waste per store."""
    wt = F.col("wasteType")
    is_pre = wt.eqNullSafe(PRE_CONSUMER)
    is_post = wt.eqNullSafe(POST_CONSUMER)
    return records.groupBy("storeId").agg(
        F.count(F.lit(1)).alias("records"),
        _sum_where(is_pre).alias("preConsumerOunces"),
        _sum_where(is_post).alias("postConsumerOunces"),
        _sum_where(~is_pre & ~is_post).alias("otherOunces"),
        F.sum("quantity").cast("bigint").alias("totalOunces"),
    )


def store_monthly_totals(records: DataFrame) -> DataFrame:
    """Records and ounces per store and period text (malformed periods included)."""
    return (
        with_period(records)
        .groupBy("storeId", "year", "month")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("quantity").cast("bigint").alias("totalOunces"))
    )


def recorder_activity(records: DataFrame) -> DataFrame:
    """Records and ounces per (storeId, recordedBy), names compared as exact text."""
    return records.groupBy("storeId", "recordedBy").agg(
        F.count(F.lit(1)).alias("records"), F.sum("quantity").cast("bigint").alias("totalOunces")
    )


def top_loss_reasons_per_store(records: DataFrame, k: int = 3) -> DataFrame:
    """Each store's top `k` loss reasons by ounces, ties by reason text.

    The ranking runs over per-(store, reason) sums, never over raw rows, so a
    store holding a large share of all records costs one small window group.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    sums = (
        records.filter(F.col("storeId").isNotNull() & F.col("lossReason").isNotNull())
        .groupBy("storeId", "lossReason")
        .agg(F.sum("quantity").cast("bigint").alias("totalQuantity"))
        .filter(F.col("totalQuantity").isNotNull())
    )
    w = Window.partitionBy("storeId").orderBy(F.col("totalQuantity").desc(), F.col("lossReason").asc())
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("storeId", "rank", "lossReason", "totalQuantity")
    )


def top_stores_by_month(records: DataFrame, k: int = 10) -> DataFrame:
    """Stores ranked by ounces within each calendar month of the timestamp text."""
    from wastelens.functions.period import is_calendar_month, is_four_digit_year

    if k < 1:
        raise ValueError("k must be a positive integer")
    sums = (
        with_period(records)
        .filter(
            is_four_digit_year("year")
            & is_calendar_month("month")
            & F.col("storeId").isNotNull()
            & F.col("quantity").isNotNull()
        )
        .groupBy("year", "month", "storeId")
        .agg(F.sum("quantity").cast("bigint").alias("totalQuantity"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("totalQuantity").desc(), F.col("storeId").asc())
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year", "month", "rank", "storeId", "totalQuantity")
    )


# Reference SQL (DuckDB, over a view named waste_records) of the per-store views.
STORE_TOTALS_SQL = """
SELECT storeId, count(*) AS records,
  CAST(sum(CASE WHEN wasteType = 'Pre-consumer' THEN quantity END) AS BIGINT) AS preConsumerOunces,
  CAST(sum(CASE WHEN wasteType = 'Post-consumer' THEN quantity END) AS BIGINT) AS postConsumerOunces,
  CAST(sum(CASE WHEN wasteType IS NULL OR wasteType NOT IN ('Pre-consumer', 'Post-consumer')
                THEN quantity END) AS BIGINT) AS otherOunces,
  CAST(sum(quantity) AS BIGINT) AS totalOunces
FROM waste_records GROUP BY storeId
"""

STORE_MONTH_TOTALS_SQL = """
SELECT storeId, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month,
       count(*) AS records, CAST(sum(quantity) AS BIGINT) AS totalOunces
FROM waste_records GROUP BY ALL
"""

STORE_RECORDER_TOTALS_SQL = """
SELECT storeId, recordedBy, count(*) AS records, CAST(sum(quantity) AS BIGINT) AS totalOunces
FROM waste_records GROUP BY storeId, recordedBy
"""

TOP_REASONS_PER_STORE_SQL = """
WITH s AS (
  SELECT storeId, lossReason, CAST(sum(quantity) AS BIGINT) AS totalQuantity FROM waste_records
  WHERE storeId IS NOT NULL AND lossReason IS NOT NULL GROUP BY storeId, lossReason
  HAVING sum(quantity) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY storeId ORDER BY totalQuantity DESC, lossReason ASC) AS rank FROM s)
SELECT storeId, CAST(rank AS INTEGER) AS rank, lossReason, totalQuantity FROM r WHERE rank <= {k}
"""

TOP_STORES_PER_MONTH_SQL = """
WITH d AS (SELECT substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month, storeId, quantity
           FROM waste_records),
s AS (SELECT year, month, storeId, CAST(sum(quantity) AS BIGINT) AS totalQuantity FROM d
      WHERE regexp_matches(year, '^[0-9]{{4}}$') AND month IN ('01','02','03','04','05','06','07','08','09','10','11','12')
        AND storeId IS NOT NULL AND quantity IS NOT NULL GROUP BY year, month, storeId),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY totalQuantity DESC, storeId ASC) AS rank FROM s)
SELECT year, month, CAST(rank AS INTEGER) AS rank, storeId, totalQuantity FROM r WHERE rank <= {k}
"""

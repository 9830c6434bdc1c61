"""Heaviest single disposals per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.period import is_calendar_month, is_four_digit_year
from wastelens.operators.filters import with_period
from wastelens.schema import RECORD_COLUMNS

_TIE_BREAK = ("timestamp", "storeId", "recordedBy", "foodCategory", "wasteType", "lossReason")


def heaviest_disposals(records: DataFrame, n: int = 5) -> DataFrame:
    """The `n` heaviest disposals of each calendar month, ranked 1..n.

    Ranks use row_number over the month with every column as a tie-break, so
    identical rows take consecutive ranks. Sorting every record would cost a
    full sort of the table, so the work is cut in two:

    1. rows are counted per (month, quantity) (a partial aggregation), the n
       largest distinct quantities of each month are kept (a per-group limit
       applied before the shuffle), and a running count over those at most n
       rows gives each month's threshold: the quantity of its n-th heaviest
       row;
    2. only rows at or above their month's threshold are ranked. The
       thresholds table has one row per calendar month (at most 120,000), so
       it is broadcast.

    Every row of the top n is at or above the threshold, so the result is
    exact; ties at the threshold only add candidates.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    month_index = F.col("year").cast("int") * 12 + F.col("month").cast("int")
    rows = (
        with_period(records)
        .filter(is_four_digit_year("year") & is_calendar_month("month") & F.col("quantity").isNotNull())
        .withColumn("month_index", month_index)
    )
    by_quantity = Window.partitionBy("month_index").orderBy(F.col("quantity").desc())
    counts = rows.groupBy("month_index", "quantity").agg(F.count(F.lit(1)).alias("c"))
    top_values = counts.withColumn("rn", F.row_number().over(by_quantity)).filter(F.col("rn") <= n)
    running = top_values.withColumn(
        "cum", F.sum("c").over(by_quantity.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    thresholds = (
        running.filter(F.col("cum") - F.col("c") < n)
        .groupBy("month_index")
        .agg(F.min("quantity").alias("threshold"))
    )
    candidates = rows.join(F.broadcast(thresholds), "month_index").filter(F.col("quantity") >= F.col("threshold"))
    order = [F.col("quantity").desc()] + [F.col(c).asc_nulls_last() for c in _TIE_BREAK]
    w = Window.partitionBy("month_index").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("year", "month", "rank", *RECORD_COLUMNS)
    )


# Reference SQL (DuckDB, over a view named waste_records): the n heaviest disposals per month.
HEAVIEST_PER_MONTH_SQL = """
WITH d AS (SELECT *, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month FROM waste_records
           WHERE quantity IS NOT NULL AND regexp_matches(substring(timestamp, 7, 4), '^[0-9]{{4}}$')
             AND substring(timestamp, 1, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY quantity DESC,
        timestamp ASC NULLS LAST, storeId ASC NULLS LAST, recordedBy ASC NULLS LAST, foodCategory ASC NULLS LAST,
        wasteType ASC NULLS LAST, lossReason ASC NULLS LAST) AS rank FROM d)
SELECT year, month, CAST(rank AS INTEGER) AS rank, timestamp, recordedBy, storeId, foodCategory, wasteType,
       lossReason, quantity
FROM r WHERE rank <= {n}
"""

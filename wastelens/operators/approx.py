"""Sketch-based statistics: distinct counts and percentiles with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_distinct_recorders_by_store(records: DataFrame) -> DataFrame:
    """Exact records and estimated distinct employees (exact text) per non-null store."""
    return (
        records.filter(F.col("storeId").isNotNull())
        .groupBy("storeId")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("recordedBy", DISTINCT_RSD).cast("bigint").alias("approxRecorders"),
        )
    )


def approx_quantity_percentiles_by_category(records: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ounces per food category."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        records.filter(F.col("quantity").isNotNull())
        .groupBy("foodCategory")
        .agg(F.count("quantity").alias("rows"), q.alias("p"))
        .select(
            "foodCategory",
            "rows",
            F.col("p")[0].cast("int").alias("p50"),
            F.col("p")[1].cast("int").alias("p90"),
            F.col("p")[2].cast("int").alias("p99"),
        )
    )

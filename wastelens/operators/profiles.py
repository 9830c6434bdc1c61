"""Small daily summaries of each store, from which any span of days is answered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.functions.timestamps import parse_record_timestamp

# Bits of a distinct count's registers: a standard error of 0.8%, so 5% is never reached in practice.
RECORDER_BITS = 14
# Size of the quantile summaries: ranks are off by 0.3% at most in 99 of 100 cases.
QUANTILE_SIZE = 1000
QUANTILES = (0.5, 0.9, 0.99)


def write_daily_profiles(records: DataFrame, path: str) -> None:
    """Write one row per store and calendar day: records, quantities, and summaries of employees and quantities.

    Rows with a null store or an invalid timestamp take no part. Rows are sorted by day, so
    that a span reads only its part of the files.
    """
    rows = records.select("storeId", parse_record_timestamp()["day"].alias("day"), "recordedBy", "quantity")
    profiles = rows.dropna(subset=["storeId", "day"]).groupBy("storeId", "day")
    profiles = profiles.agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("recordedBy", RECORDER_BITS).alias("recorders"),
        F.count("quantity").alias("quantities"),
        F.kll_sketch_agg_bigint(F.col("quantity").cast("long"), QUANTILE_SIZE).alias("weights"),
    )
    profiles.repartitionByRange("day", "storeId").sortWithinPartitions("day", "storeId").write.parquet(path)


def store_profiles(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each store's records from `first_day` to `last_day`, both included: their number, about how many employees
    made them, and typical and extreme quantities (found in the data; null where all are null).

    Only the written summaries are read and merged, whatever the span.
    """
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    merged = days.groupBy("storeId").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("recorders")).alias("approxRecorders"),
        F.sum("quantities").alias("quantities"),
        F.kll_merge_agg_bigint("weights", QUANTILE_SIZE).alias("weights"),
    )
    values = {
        f"p{round(100 * share)}": F.when(F.col("quantities") > 0, F.kll_sketch_get_quantile_bigint("weights", F.lit(share))).cast("int")
        for share in QUANTILES
    }
    return merged.select("storeId", "records", "approxRecorders", *[value.alias(name) for name, value in values.items()])

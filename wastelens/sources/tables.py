"""Parquet tables of a data folder, read with explicit column lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wastelens.schema import DATED_SCHEMA, FEED_SCHEMA, RECORD_COLUMNS, REQUEST_SCHEMA

_COLUMNS = {
    "waste_records": list(RECORD_COLUMNS),
    "waste_feed": [f.name for f in FEED_SCHEMA.fields],
    "report_requests": [f.name for f in REQUEST_SCHEMA.fields],
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir` (a `<name>.parquet` file or folder).

    Known tables are projected to their model's columns in model order, so
    later projections prune the Parquet scan to the columns a query uses.
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    cols = _COLUMNS.get(name)
    return df.select(*cols) if cols else df


def read_dated_parquet(spark: SparkSession, path: str, schema=DATED_SCHEMA) -> DataFrame:
    """Read records stored partitioned by year and month with the explicit schema.

    Giving the schema keeps partition values as text, so month '03' stays '03'
    instead of being inferred as the integer 3.
    """
    return spark.read.schema(schema).parquet(path)

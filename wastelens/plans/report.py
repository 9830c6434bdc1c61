"""The waste report: five tables for all time, a year, or a month.

A report holds ounces by waste type (aggregateQuantity), by food category
(aggregateQuantityByFood) and by loss reason (aggregateQuantityByLoss), plus
the period's exactly pre- and post-consumer records. The modes differ in two
ways that readers of existing reports rely on:

* the monthly report totals food categories and loss reasons over its
  pre-consumer rows only, while the yearly and all-time reports use all rows;
* the all-time extracts keep the seven record columns, the others append
  year and month.

`breakdown_scope` ("all" or "pre_consumer") overrides the first rule.
All three totals come from one aggregation over the period's rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.functions.period import validate_period
from wastelens.operators.filters import filter_period, post_consumer_records, pre_consumer_records
from wastelens.operators.totals import dimension_totals
from wastelens.schema import (
    AGGREGATE_BY_FOOD,
    AGGREGATE_BY_LOSS,
    AGGREGATE_QUANTITY,
    POST_CONSUMER_RECORDS,
    PRE_CONSUMER_RECORDS,
    REPORT_TABLES,
    TOTALS_TABLE_DIMENSION,
)
from wastelens.sinks.files import OutputExistsError, path_exists, write_csv_directory, write_single_csv

_SCOPES = ("all", "pre_consumer")


def _breakdown_pre_only(year: int | None, month: int | None, breakdown_scope: str | None) -> bool:
    if breakdown_scope is None:
        return month is not None
    if breakdown_scope not in _SCOPES:
        raise ValueError(f"breakdown_scope must be one of {_SCOPES}, got {breakdown_scope!r}")
    return breakdown_scope == "pre_consumer"


def waste_summary(
    records: DataFrame,
    year: int | None = None,
    month: int | None = None,
    breakdown_scope: str | None = None,
) -> DataFrame:
    """The report's three totals as one table: dimension, label, totalQuantity."""
    validate_period(year, month)
    rows = filter_period(records, year, month)
    return dimension_totals(rows, (), _breakdown_pre_only(year, month, breakdown_scope))


@dataclass
class Report:
    """The five tables of one report, by output name, and their summary."""

    tables: dict[str, DataFrame]
    summary: DataFrame


def build_report(
    records: DataFrame,
    year: int | None = None,
    month: int | None = None,
    breakdown_scope: str | None = None,
) -> Report:
    """The five report tables for the period.

    The totals are computed and stored at once, so writing and returning them reads no
    records again; the two extracts are built when they are written.
    """
    validate_period(year, month)
    rows = filter_period(records, year, month)
    summary = dimension_totals(rows, (), _breakdown_pre_only(year, month, breakdown_scope)).checkpoint()

    def totals(name: str) -> DataFrame:
        dim = TOTALS_TABLE_DIMENSION[name]
        return summary.filter(F.col("dimension") == dim).select(
            F.col("label").alias(dim), F.col("totalQuantity").alias("sum(quantity)")
        )

    tables = {
        AGGREGATE_QUANTITY: totals(AGGREGATE_QUANTITY),
        PRE_CONSUMER_RECORDS: pre_consumer_records(rows),
        POST_CONSUMER_RECORDS: post_consumer_records(rows),
        AGGREGATE_BY_FOOD: totals(AGGREGATE_BY_FOOD),
        AGGREGATE_BY_LOSS: totals(AGGREGATE_BY_LOSS),
    }
    return Report(tables=tables, summary=summary)


def _targets(output_dir: str, extension: str) -> dict[str, str]:
    return {name: os.path.join(output_dir, f"{name}{extension}") for name in REPORT_TABLES}


def _refuse_existing(spark: SparkSession, targets: dict[str, str], mode: str) -> None:
    if mode == "overwrite":
        return
    existing = [t for t in targets.values() if path_exists(spark, t)]
    if existing:
        raise OutputExistsError(f"report outputs exist, nothing written: {existing}")


def write_report_csv(
    report: Report,
    output_dir: str,
    mode: str = "errorifexists",
    single_file_extracts: bool = True,
) -> dict[str, str]:
    """Write each table as one headerless `<name>.csv` in `output_dir`.

    Every target is checked before anything is written. With
    `single_file_extracts=False` the two record extracts, which grow with the data, are
    written as folders `<name>.csv/` of part files, which every file system can hold.
    """
    spark = report.summary.sparkSession
    targets = _targets(output_dir, ".csv")
    _refuse_existing(spark, targets, mode)
    for name in REPORT_TABLES:
        if not single_file_extracts and name in (PRE_CONSUMER_RECORDS, POST_CONSUMER_RECORDS):
            write_csv_directory(report.tables[name], targets[name], mode=mode)
        else:
            write_single_csv(report.tables[name], targets[name], mode=mode)
    return targets


def write_report_parquet(report: Report, output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the five tables as Parquet tables named after them under `output_dir`.

    Extracts are written in parallel by every task; totals keep their exact
    labels (Parquet keeps spaces and the difference between empty and null).
    """
    spark = report.summary.sparkSession
    targets = _targets(output_dir, "")
    _refuse_existing(spark, targets, mode)
    for name in REPORT_TABLES:
        report.tables[name].write.mode(mode).parquet(targets[name])
    return targets


def read_report_totals(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """The three written totals tables read back as one (dimension, label, totalQuantity) table."""
    parts = []
    for name, dim in TOTALS_TABLE_DIMENSION.items():
        t = spark.read.parquet(targets[name])
        parts.append(
            t.select(
                F.lit(dim).alias("dimension"),
                F.col(dim).cast("string").alias("label"),
                F.col("sum(quantity)").cast("bigint").alias("totalQuantity"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def store_report(
    records: DataFrame,
    year: int | None = None,
    month: int | None = None,
    breakdown_scope: str | None = None,
) -> DataFrame:
    """The report's totals for every store at once: storeId, dimension, label, totalQuantity."""
    validate_period(year, month)
    rows = filter_period(records, year, month)
    return dimension_totals(rows, ("storeId",), _breakdown_pre_only(year, month, breakdown_scope))


def monthly_reports_all_periods(records: DataFrame) -> DataFrame:
    """Every month's report totals in one pass: year, month, dimension, label, totalQuantity.

    Groups are the distinct (year, month) texts present, malformed and null
    ones included; food-category and loss-reason totals count only exactly
    pre-consumer rows, as a monthly report does.
    """
    from wastelens.operators.filters import with_period

    return dimension_totals(with_period(records), ("year", "month"), True)


def store_monthly_reports(records: DataFrame) -> DataFrame:
    """Every store's monthly report totals in one pass.

    Columns storeId, year, month, dimension, label, totalQuantity; the month
    rule applies (food-category and loss-reason totals count only exactly
    pre-consumer rows), and null stores and malformed periods are groups.
    """
    from wastelens.operators.filters import with_period

    return dimension_totals(with_period(records), ("storeId", "year", "month"), True)


def run_report_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    year: int | None = None,
    month: int | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read every CSV file under `input_path` and write the period's report as five CSV files.

    This is the report job end to end: a headerless permissive read with the
    fixed schema, the period filter, and `<name>.csv` for each of the five
    tables in `output_dir`, refusing to run when any target exists. Returns
    the summary (dimension, label, totalQuantity) with exact labels.
    """
    from wastelens.sources.csv import read_waste_csv

    validate_period(year, month)
    report = build_report(read_waste_csv(spark, input_path), year, month)
    write_report_csv(report, output_dir, mode=mode)
    return report.summary


# Reference SQL (DuckDB, over a view named waste_records) of the all-time summary,
# the all-time per-store report and every month's report.
ALL_TIME_SUMMARY_SQL = """
SELECT 'wasteType' AS dimension, wasteType AS label, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM waste_records GROUP BY wasteType
UNION ALL
SELECT 'foodCategory', foodCategory, CAST(sum(quantity) AS BIGINT) FROM waste_records GROUP BY foodCategory
UNION ALL
SELECT 'lossReason', lossReason, CAST(sum(quantity) AS BIGINT) FROM waste_records GROUP BY lossReason
"""

ALL_TIME_STORE_REPORT_SQL = """
SELECT storeId, 'wasteType' AS dimension, wasteType AS label, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM waste_records GROUP BY storeId, wasteType
UNION ALL
SELECT storeId, 'foodCategory', foodCategory, CAST(sum(quantity) AS BIGINT) FROM waste_records GROUP BY storeId, foodCategory
UNION ALL
SELECT storeId, 'lossReason', lossReason, CAST(sum(quantity) AS BIGINT) FROM waste_records GROUP BY storeId, lossReason
"""

# Every store's monthly report totals.
STORE_MONTH_REPORT_SQL = """
WITH d AS (SELECT *, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month FROM waste_records)
SELECT storeId, year, month, 'wasteType' AS dimension, wasteType AS label, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM d GROUP BY storeId, year, month, wasteType
UNION ALL
SELECT storeId, year, month, 'foodCategory', foodCategory, CAST(sum(quantity) AS BIGINT)
FROM d WHERE wasteType = 'Pre-consumer' GROUP BY storeId, year, month, foodCategory
UNION ALL
SELECT storeId, year, month, 'lossReason', lossReason, CAST(sum(quantity) AS BIGINT)
FROM d WHERE wasteType = 'Pre-consumer' GROUP BY storeId, year, month, lossReason
"""

# A year's (or a month's) summary; with a month, only pre-consumer rows count toward
# the food-category and loss-reason totals ({pre_only}).
PERIOD_SUMMARY_SQL = """
WITH p AS (SELECT * FROM waste_records WHERE substring(timestamp, 7, 4) = '{year}' {month_filter})
SELECT 'wasteType' AS dimension, wasteType AS label, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM p GROUP BY wasteType
UNION ALL
SELECT 'foodCategory', foodCategory, CAST(sum(quantity) AS BIGINT) FROM p WHERE true {pre_only} GROUP BY foodCategory
UNION ALL
SELECT 'lossReason', lossReason, CAST(sum(quantity) AS BIGINT) FROM p WHERE true {pre_only} GROUP BY lossReason
"""

EVERY_MONTH_REPORT_SQL = """
WITH d AS (SELECT *, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month FROM waste_records)
SELECT year, month, 'wasteType' AS dimension, wasteType AS label, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM d GROUP BY year, month, wasteType
UNION ALL
SELECT year, month, 'foodCategory', foodCategory, CAST(sum(quantity) AS BIGINT)
FROM d WHERE wasteType = 'Pre-consumer' GROUP BY year, month, foodCategory
UNION ALL
SELECT year, month, 'lossReason', lossReason, CAST(sum(quantity) AS BIGINT)
FROM d WHERE wasteType = 'Pre-consumer' GROUP BY year, month, lossReason
"""

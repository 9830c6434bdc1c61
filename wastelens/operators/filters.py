"""Row filters and the period step; none of them reorders or deduplicates rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.labels import assigned_loss_reason, derived_waste_type
from wastelens.functions.period import month_key, month_text, validate_period, year_key, year_text
from wastelens.schema import POST_CONSUMER, PRE_CONSUMER


def with_period(records: DataFrame) -> DataFrame:
    """Append `year` (characters 7-10 of timestamp) and `month` (characters 1-2) as text."""
    return records.withColumns({"year": year_text("timestamp"), "month": month_text("timestamp")})


def filter_year(dated: DataFrame, year: int) -> DataFrame:
    """Rows whose year text equals the year's decimal text ('21 1' never matches 2021)."""
    return dated.filter(F.col("year") == F.lit(year_key(year)))


def filter_month(dated: DataFrame, month: int) -> DataFrame:
    """Rows whose month text equals the month padded to two digits, in any year."""
    return dated.filter(F.col("month") == F.lit(month_key(month)))


def dated_for_filtering(records: DataFrame) -> DataFrame:
    """Records with year and month text for period filters.

    A table that already carries `year` and `month` (such as the record store,
    partitioned by them) keeps its columns, so a filter on them reads only
    the matching partition folders. Those columns were sliced from the
    timestamp text in the same way; the only difference, an empty period
    text stored as null, never matches a year or month a filter asks for.
    Other tables get the columns sliced from the timestamp.
    """
    if "year" in records.columns and "month" in records.columns:
        return records
    return with_period(records)


def filter_period(records: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """All records without a year; else the dated records of the year, or of its month."""
    validate_period(year, month)
    if year is None:
        return records
    dated = filter_year(dated_for_filtering(records), year)
    return dated if month is None else filter_month(dated, month)


def pre_consumer_records(records: DataFrame) -> DataFrame:
    """Rows whose wasteType is exactly 'Pre-consumer'."""
    return records.filter(F.col("wasteType") == F.lit(PRE_CONSUMER))


def post_consumer_records(records: DataFrame) -> DataFrame:
    """Rows whose wasteType is exactly 'Post-consumer'."""
    return records.filter(F.col("wasteType") == F.lit(POST_CONSUMER))


def _labels(values: Iterable[str], what: str) -> list[str]:
    if isinstance(values, str):
        values = [values]
    labels = list(dict.fromkeys(values))
    if not labels:
        raise ValueError(f"at least one {what} label is needed")
    return labels


def filter_food_category(records: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Rows whose foodCategory equals one of `categories` as exact text; null never matches."""
    return records.filter(F.col("foodCategory").isin(_labels(categories, "food category")))


def filter_loss_reason(records: DataFrame, reasons: Iterable[str]) -> DataFrame:
    """Rows whose lossReason equals one of `reasons` as exact text; null never matches."""
    return records.filter(F.col("lossReason").isin(_labels(reasons, "loss reason")))


def classify_waste_type(records: DataFrame) -> DataFrame:
    """Append derivedWasteType from the category alone; the recorded wasteType is not consulted."""
    return records.withColumn("derivedWasteType", derived_waste_type("foodCategory"))


def assign_loss_reason(records: DataFrame) -> DataFrame:
    """Append assignedLossReason: customer meal disposal for post-consumer waste, else as recorded."""
    return records.withColumn("assignedLossReason", assigned_loss_reason("wasteType", "lossReason"))


def preview_records(records: DataFrame, n: int = 20) -> DataFrame:
    """Up to `n` dated records, any of them: what the report job prints before asking for a period."""
    return with_period(records).limit(n)


# Reference SQL (DuckDB, over a view named waste_records) of the record-level steps.
DATED_RECORDS_SQL = """
SELECT *, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month
FROM waste_records
"""

RECORDS_OF_YEAR_SQL = """
SELECT *, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month
FROM waste_records
WHERE substring(timestamp, 7, 4) = '{year}'
"""

RECORDS_OF_MONTH_ALL_YEARS_SQL = """
SELECT *, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month
FROM waste_records
WHERE substring(timestamp, 1, 2) = lpad('{month}', 2, '0')
"""

PRE_CONSUMER_RECORDS_SQL = "SELECT * FROM waste_records WHERE wasteType = 'Pre-consumer'"

POST_CONSUMER_RECORDS_SQL = "SELECT * FROM waste_records WHERE wasteType = 'Post-consumer'"

RECORDS_OF_CATEGORIES_SQL = "SELECT * FROM waste_records WHERE foodCategory IN ({labels})"

RECORDS_OF_REASONS_SQL = "SELECT * FROM waste_records WHERE lossReason IN ({labels})"

DERIVED_WASTE_TYPE_SQL = """
SELECT *, CASE WHEN foodCategory IS NOT DISTINCT FROM 'Prepared Meal'
               THEN 'Post-consumer' ELSE 'Pre-consumer' END AS derivedWasteType
FROM waste_records
"""

ASSIGNED_LOSS_REASON_SQL = """
SELECT *, CASE WHEN wasteType IS NOT DISTINCT FROM 'Post-consumer'
               THEN 'Customer Meal Disposal' ELSE lossReason END AS assignedLossReason
FROM waste_records
"""

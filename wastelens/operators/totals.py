"""Ounce totals by label.

Every total is a one-key (or few-key) hash aggregation: Spark sums within each
input partition first and shuffles only partial sums, so hot labels cost no
more than rare ones. Sums skip null quantities, count negatives and repeated
rows, and are null for a group without any quantity; a null label is a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.units import KILOGRAMS_PER_OUNCE, OUNCES_PER_POUND, OUNCES_PER_SHORT_TON
from wastelens.schema import PRE_CONSUMER


def _total(records: DataFrame, key: str) -> DataFrame:
    return records.groupBy(key).agg(F.sum("quantity").cast("bigint").alias("totalQuantity"))


def total_by_waste_type(records: DataFrame) -> DataFrame:
    """Ounces per waste type: the report's aggregateQuantity table."""
    return _total(records, "wasteType")


def total_by_food_category(records: DataFrame) -> DataFrame:
    """Ounces per food category: the report's aggregateQuantityByFood table."""
    return _total(records, "foodCategory")


def total_by_loss_reason(records: DataFrame) -> DataFrame:
    """Ounces per loss reason: the report's aggregateQuantityByLoss table."""
    return _total(records, "lossReason")


def dimension_totals(
    records: DataFrame,
    keys: Sequence[str] = (),
    breakdown_pre_consumer_only: bool | Column = False,
) -> DataFrame:
    """Totals by waste type, food category and loss reason as one long table.

    Returns `*keys, dimension, label, totalQuantity`. The records are scanned
    once: they are summed by (keys, wasteType, foodCategory, lossReason) first,
    a table no larger than the distinct label combinations, and that small
    table is unfolded into one row per dimension and re-summed. With
    `breakdown_pre_consumer_only` (a bool, or a per-row boolean column over
    `keys`), only rows whose wasteType is exactly 'Pre-consumer' count toward
    the food-category and loss-reason totals.
    """
    keys = list(keys)
    fine = records.groupBy(*keys, "wasteType", "foodCategory", "lossReason").agg(
        F.sum("quantity").alias("q")
    )
    if isinstance(breakdown_pre_consumer_only, bool):
        restrict = F.lit(breakdown_pre_consumer_only)
    else:
        restrict = breakdown_pre_consumer_only
    counts_toward_breakdown = ~restrict | F.col("wasteType").eqNullSafe(PRE_CONSUMER)

    def entry(dimension: str) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"), F.col(dimension).alias("label"), F.col("q").alias("q")
        )

    entries = F.array(
        entry("wasteType"),
        F.when(counts_toward_breakdown, entry("foodCategory")),
        F.when(counts_toward_breakdown, entry("lossReason")),
    )
    unfolded = fine.select(*keys, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return unfolded.groupBy(*keys, F.col("e.dimension").alias("dimension"), F.col("e.label").alias("label")).agg(
        F.sum("e.q").cast("bigint").alias("totalQuantity")
    )


def convert_units(records: DataFrame) -> DataFrame:
    """Ounces per waste type with pounds, short tons and kilograms beside them."""
    t = F.col("totalQuantity")
    return total_by_waste_type(records).select(
        "wasteType",
        "totalQuantity",
        (t / F.lit(float(OUNCES_PER_POUND))).alias("pounds"),
        (t / F.lit(float(OUNCES_PER_SHORT_TON))).alias("shortTons"),
        (t.cast("double") * F.lit(KILOGRAMS_PER_OUNCE)).alias("kilograms"),
    )


def category_share_of_waste(records: DataFrame) -> DataFrame:
    """Each food category's ounces and its share of all ounces discarded.

    The per-category totals (one row per category) are stored first; the grand total is a scalar subquery over them, so the records are
    scanned once and every task receives the single value. The share is null
    when the grand total is zero or null.
    """
    by_category = total_by_food_category(records).checkpoint()
    grand_total = by_category.agg(F.sum("totalQuantity")).scalar()
    share = F.col("totalQuantity").cast("double") / F.nullif(grand_total, F.lit(0))
    return by_category.select("foodCategory", "totalQuantity", share.alias("share"))


def category_reason_matrix(records: DataFrame) -> DataFrame:
    """Records and ounces per (foodCategory, lossReason) pair."""
    return records.groupBy("foodCategory", "lossReason").agg(
        F.count(F.lit(1)).alias("records"), F.sum("quantity").cast("bigint").alias("totalQuantity")
    )


# Reference SQL (DuckDB, over a view named waste_records) of the totals.
OUNCES_BY_WASTE_TYPE_SQL = """
SELECT wasteType, CAST(sum(quantity) AS BIGINT) AS totalQuantity FROM waste_records GROUP BY wasteType
"""

OUNCES_BY_FOOD_CATEGORY_SQL = """
SELECT foodCategory, CAST(sum(quantity) AS BIGINT) AS totalQuantity FROM waste_records GROUP BY foodCategory
"""

OUNCES_BY_LOSS_REASON_SQL = """
SELECT lossReason, CAST(sum(quantity) AS BIGINT) AS totalQuantity FROM waste_records GROUP BY lossReason
"""

OUNCES_IN_MASS_UNITS_SQL = """
SELECT wasteType, t AS totalQuantity, t / 16.0 AS pounds, t / 32000.0 AS shortTons,
       CAST(t AS DOUBLE) * 0.028349523125 AS kilograms
FROM (SELECT wasteType, CAST(sum(quantity) AS BIGINT) AS t FROM waste_records GROUP BY wasteType)
"""

CATEGORY_SHARE_SQL = """
WITH c AS (SELECT foodCategory, CAST(sum(quantity) AS BIGINT) AS t FROM waste_records GROUP BY foodCategory),
     g AS (SELECT CAST(sum(quantity) AS BIGINT) AS total FROM waste_records)
SELECT foodCategory, t AS totalQuantity,
       CASE WHEN g.total IS NULL OR g.total = 0 THEN NULL ELSE CAST(t AS DOUBLE) / g.total END AS share
FROM c, g
"""

CATEGORY_REASON_PAIRS_SQL = """
SELECT foodCategory, lossReason, count(*) AS records, CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM waste_records GROUP BY foodCategory, lossReason
"""

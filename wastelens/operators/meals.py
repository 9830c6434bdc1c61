"""Waste in relation to the meals that stores served."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.period import is_calendar_month, is_four_digit_year
from wastelens.operators.filters import with_period


def _per_meal() -> F.Column:
    return F.when(F.col("meals") > 0, F.col("totalOunces") / F.col("meals"))


def store_waste_per_meal(records: DataFrame, meals_served: DataFrame) -> DataFrame:
    """Ounces, meals and ounces per meal of each store and month that has either.

    servedDays are the days with meals, unrecordedDays those of them without any
    waste record: they make a month look better than it was. Both tables are summed
    per store and day first, so a large store is small before anything meets.
    """
    wasted = with_period(records).filter(
        F.col("storeId").isNotNull() & is_four_digit_year("year") & is_calendar_month("month")
    )
    wasted = wasted.select(
        F.col("storeId").cast("bigint").alias("storeId"),
        "year",
        "month",
        F.substring("timestamp", 1, 10).alias("day"),
        F.col("quantity").cast("bigint").alias("ounces"),
        F.lit(None).cast("bigint").alias("meals"),
        F.lit(True).alias("recorded"),
    )
    served = meals_served.filter(F.col("storeId").isNotNull() & F.col("day").isNotNull()).select(
        F.col("storeId").cast("bigint").alias("storeId"),
        F.date_format("day", "yyyy").alias("year"),
        F.date_format("day", "MM").alias("month"),
        F.date_format("day", "MM/dd/yyyy").alias("day"),
        F.lit(None).cast("bigint").alias("ounces"),
        F.col("meals").cast("bigint").alias("meals"),
        F.lit(False).alias("recorded"),
    )
    days = (
        wasted.unionByName(served)
        .groupBy("storeId", "year", "month", "day")
        .agg(F.sum("ounces").alias("ounces"), F.sum("meals").alias("meals"), F.max("recorded").alias("recorded"))
    )
    with_meals = F.col("meals") > 0
    months = days.groupBy("storeId", "year", "month").agg(
        F.sum("ounces").alias("totalOunces"),
        F.sum("meals").alias("meals"),
        F.count_if(with_meals).alias("servedDays"),
        F.count_if(with_meals & ~F.col("recorded")).alias("unrecordedDays"),
    )
    return months.select(
        "storeId", "year", "month", "totalOunces", "meals", _per_meal().alias("ouncesPerMeal"), "servedDays", "unrecordedDays"
    )


def waste_reduction_potential(records: DataFrame, meals_served: DataFrame) -> DataFrame:
    """Each store's ounces per food category beyond what the median store discards for as many meals.

    Stores without meals in total are left out. The median is taken over sums, at most
    one for each store in a category.
    """
    meals = (
        meals_served.filter(F.col("storeId").isNotNull())
        .groupBy(F.col("storeId").cast("bigint").alias("storeId"))
        .agg(F.sum("meals").cast("bigint").alias("meals"))
        .filter("meals > 0")
    )
    ounces = (
        records.filter(F.col("storeId").isNotNull())
        .groupBy(F.col("storeId").cast("bigint").alias("storeId"), "foodCategory")
        .agg(F.sum("quantity").cast("bigint").alias("totalOunces"))
        .filter(F.col("totalOunces").isNotNull())
    )
    median = F.median("ouncesPerMeal").over(Window.partitionBy("foodCategory"))
    rows = ounces.join(meals, "storeId").withColumn("ouncesPerMeal", _per_meal())
    rows = rows.withColumn("medianOuncesPerMeal", median)
    above = F.col("ouncesPerMeal") > F.col("medianOuncesPerMeal")
    excess = F.when(above, F.col("totalOunces") - F.col("medianOuncesPerMeal") * F.col("meals")).otherwise(0.0)
    return rows.select(
        "storeId", "foodCategory", "totalOunces", "meals", "ouncesPerMeal", "medianOuncesPerMeal", excess.alias("excessOunces")
    )


def _month_number(year: F.Column, month: F.Column) -> F.Column:
    """Months since year 0, so that the month before is one less, also in January."""
    return year.cast("int") * 12 + month.cast("int") - 1


def _with_month_before(sums: DataFrame, keys: list[str], value: str, previous: str) -> DataFrame:
    """Each monthly sum beside that of the calendar month before; 0 where a month has none.

    Every sum counts twice, for its own month and for the next, so no join is needed.
    """
    own = F.struct("number", F.col(value).alias(value), F.lit(0).cast("bigint").alias(previous))
    following = F.struct(
        (F.col("number") + 1).alias("number"), F.lit(0).cast("bigint").alias(value), F.col(value).alias(previous)
    )
    return (
        sums.select(*keys, F.inline(F.array(own, following)))
        .groupBy(*keys, "number")
        .agg(F.sum(value).alias(value), F.sum(previous).alias(previous))
    )


def waste_change_drivers(records: DataFrame, meals_served: DataFrame) -> DataFrame:
    """What changed each store's waste of a food category since the month before.

    mealsEffect is the change that serving more or fewer meals alone would have brought,
    rateEffect that from wasting more or less per meal; they add up to the whole change.
    Months count where the store served meals in both. Products are exact decimals, so an
    unchanged rate has no effect at all.
    """
    dated = with_period(records).filter(
        F.col("storeId").isNotNull()
        & F.col("quantity").isNotNull()
        & is_four_digit_year("year")
        & is_calendar_month("month")
    )
    store = F.col("storeId").cast("bigint").alias("storeId")
    wasted = dated.groupBy(store, _month_number(F.col("year"), F.col("month")).alias("number"), "foodCategory").agg(
        F.sum("quantity").cast("bigint").alias("ounces")
    )
    served = (
        meals_served.filter(F.col("storeId").isNotNull() & F.col("day").isNotNull())
        .groupBy(store, _month_number(F.year("day"), F.month("day")).alias("number"))
        .agg(F.sum("meals").cast("bigint").alias("meals"))
        .filter("meals > 0")
    )
    wasted = _with_month_before(wasted, ["storeId", "foodCategory"], "ounces", "previousOunces")
    served = _with_month_before(served, ["storeId"], "meals", "previousMeals").filter("meals > 0 AND previousMeals > 0")
    ounces, previous, meals, meals_before = (
        F.col(name).cast("decimal(19,0)") for name in ("ounces", "previousOunces", "meals", "previousMeals")
    )
    by_meals = previous * (meals - meals_before)
    by_rate = ounces * meals_before - previous * meals
    return wasted.join(served, ["storeId", "number"]).select(
        "storeId",
        F.format_string("%04d", F.floor(F.col("number") / 12)).alias("year"),
        F.format_string("%02d", F.col("number") % 12 + 1).alias("month"),
        "foodCategory",
        "ounces",
        "previousOunces",
        (by_meals.cast("double") / F.col("previousMeals")).alias("mealsEffect"),
        (by_rate.cast("double") / F.col("previousMeals")).alias("rateEffect"),
    )


# Reference SQL (DuckDB, over views named waste_records and meals_served).
WASTE_PER_MEAL_SQL = """
WITH w AS (SELECT storeId, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month,
                  substring(timestamp, 1, 10) AS day, quantity FROM waste_records
           WHERE storeId IS NOT NULL AND regexp_full_match(substring(timestamp, 7, 4), '[0-9]{4}')
             AND regexp_full_match(substring(timestamp, 1, 2), '0[1-9]|1[0-2]')),
d AS (SELECT storeId, day, sum(meals) AS meals FROM meals_served
      WHERE storeId IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
m AS (SELECT storeId, strftime(day, '%Y') AS year, strftime(day, '%m') AS month, sum(meals) AS meals,
             count(*) FILTER (meals > 0) AS servedDays,
             count(*) FILTER (meals > 0 AND (storeId, strftime(day, '%m/%d/%Y')) NOT IN (SELECT (storeId, day) FROM w))
               AS unrecordedDays
      FROM d GROUP BY ALL),
o AS (SELECT storeId, year, month, sum(quantity) AS totalOunces FROM w GROUP BY ALL)
SELECT CAST(storeId AS BIGINT) AS storeId, year, month, CAST(totalOunces AS BIGINT) AS totalOunces,
       CAST(meals AS BIGINT) AS meals, CASE WHEN meals > 0 THEN totalOunces / meals END AS ouncesPerMeal,
       coalesce(servedDays, 0) AS servedDays, coalesce(unrecordedDays, 0) AS unrecordedDays
FROM o FULL JOIN m USING (storeId, year, month)
"""

REDUCTION_POTENTIAL_SQL = """
WITH m AS (SELECT storeId, sum(meals) AS meals FROM meals_served WHERE storeId IS NOT NULL
           GROUP BY storeId HAVING sum(meals) > 0),
o AS (SELECT storeId, foodCategory, sum(quantity) AS totalOunces FROM waste_records
      GROUP BY ALL HAVING sum(quantity) IS NOT NULL),
r AS (SELECT *, totalOunces / meals AS ouncesPerMeal FROM o JOIN m USING (storeId)),
c AS (SELECT *, median(ouncesPerMeal) OVER (PARTITION BY foodCategory) AS medianOuncesPerMeal FROM r)
SELECT CAST(storeId AS BIGINT) AS storeId, foodCategory, CAST(totalOunces AS BIGINT) AS totalOunces,
       CAST(meals AS BIGINT) AS meals, ouncesPerMeal, medianOuncesPerMeal,
       CASE WHEN ouncesPerMeal > medianOuncesPerMeal THEN totalOunces - medianOuncesPerMeal * meals ELSE 0 END
         AS excessOunces
FROM c
"""

CHANGE_DRIVERS_SQL = """
WITH w AS (SELECT storeId, foodCategory, sum(quantity) AS ounces,
                  make_date(CAST(substring(timestamp, 7, 4) AS INT), CAST(substring(timestamp, 1, 2) AS INT), 1) AS month
           FROM waste_records WHERE storeId IS NOT NULL AND quantity IS NOT NULL
             AND regexp_full_match(substring(timestamp, 7, 4), '[0-9]{4}')
             AND regexp_full_match(substring(timestamp, 1, 2), '0[1-9]|1[0-2]') GROUP BY ALL),
m AS (SELECT storeId, CAST(date_trunc('month', day) AS DATE) AS month, sum(meals) AS meals FROM meals_served
      WHERE storeId IS NOT NULL AND day IS NOT NULL GROUP BY ALL HAVING sum(meals) > 0),
b AS (SELECT now.storeId, now.month, before.month AS monthBefore, now.meals, before.meals AS previousMeals
      FROM m AS now JOIN m AS before
        ON now.storeId = before.storeId AND before.month = now.month - INTERVAL 1 MONTH),
k AS (SELECT DISTINCT b.*, w.foodCategory FROM b JOIN w ON w.storeId = b.storeId AND w.month IN (b.month, b.monthBefore)),
r AS (SELECT k.*, coalesce(x.ounces, 0) AS ounces, coalesce(y.ounces, 0) AS previousOunces FROM k
      LEFT JOIN w AS x ON x.storeId = k.storeId AND x.month = k.month
                      AND x.foodCategory IS NOT DISTINCT FROM k.foodCategory
      LEFT JOIN w AS y ON y.storeId = k.storeId AND y.month = k.monthBefore
                      AND y.foodCategory IS NOT DISTINCT FROM k.foodCategory)
SELECT CAST(storeId AS BIGINT) AS storeId, strftime(month, '%Y') AS year, strftime(month, '%m') AS month, foodCategory,
       CAST(ounces AS BIGINT) AS ounces, CAST(previousOunces AS BIGINT) AS previousOunces,
       previousOunces * (meals - previousMeals) / previousMeals AS mealsEffect,
       (ounces * previousMeals - previousOunces * meals) / previousMeals AS rateEffect
FROM r
"""

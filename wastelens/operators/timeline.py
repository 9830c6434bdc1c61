"""Waste over time: months, years, days and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.period import is_calendar_month, is_four_digit_year
from wastelens.functions.timestamps import parse_record_timestamp
from wastelens.operators.filters import with_period
from wastelens.schema import PRE_CONSUMER


def _calendar_rows(records: DataFrame) -> DataFrame:
    """Dated records whose year is four ASCII digits and month '01'-'12'."""
    return with_period(records).filter(is_four_digit_year("year") & is_calendar_month("month"))


def _totals_by_valid_time(rows: DataFrame, field: str, keys: list[str], *aggs) -> DataFrame:
    """`aggs` grouped by `keys`, one of which is the timestamp's parsed `field` ('day' or
    'hour'), over rows whose timestamp is valid.

    The field is null exactly for invalid timestamps, so the timestamp is
    parsed once per row, as a grouping column, and the one null group is
    dropped after the aggregation. That group is recognised by its count of
    non-null fields, which the optimizer cannot move below the aggregation;
    a filter on validity before grouping would parse every row twice.
    """
    dated = rows.withColumn(field, parse_record_timestamp("timestamp")[field])
    return (
        dated.groupBy(*keys)
        .agg(F.count(field).alias("_dated"), *aggs)
        .filter(F.col("_dated") > 0)
        .drop("_dated")
    )


def monthly_waste_trend(records: DataFrame) -> DataFrame:
    """Records and ounces per (year, month, wasteType) of the timestamp text."""
    return (
        with_period(records)
        .groupBy("year", "month", "wasteType")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("quantity").cast("bigint").alias("totalOunces"))
    )


def cumulative_monthly_waste(records: DataFrame) -> DataFrame:
    """Ounces per calendar month and the running year-to-date total."""
    monthly = (
        _calendar_rows(records)
        .groupBy("year", "month")
        .agg(F.sum("quantity").cast("bigint").alias("monthQuantity"))
    )
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("yearToDate", F.sum("monthQuantity").over(ytd).cast("bigint"))


def year_over_year_by_category(records: DataFrame) -> DataFrame:
    """Each category's ounces per four-digit year beside the year before's.

    Totals are computed first; the comparison is a window over each category's
    yearly totals (a handful of rows per category), with the previous row used
    only when it is exactly the year before.
    """
    yearly = (
        with_period(records)
        .filter(is_four_digit_year("year"))
        .groupBy("foodCategory", "year")
        .agg(F.sum("quantity").cast("bigint").alias("totalQuantity"))
    )
    w = Window.partitionBy("foodCategory").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("totalQuantity").over(w)
    is_year_before = prev_year.cast("int") == F.col("year").cast("int") - 1
    prior = F.when(is_year_before, prev_total).cast("bigint")
    return (
        yearly.withColumn("priorYearQuantity", prior)
        .withColumn("change", (F.col("totalQuantity") - F.col("priorYearQuantity")).cast("bigint"))
        .select("foodCategory", "year", "totalQuantity", "priorYearQuantity", "change")
    )


def daily_waste_totals(records: DataFrame) -> DataFrame:
    """Records, ounces and pre-consumer ounces per store and real calendar day."""
    return _totals_by_valid_time(
        records.filter(F.col("storeId").isNotNull()),
        "day",
        ["storeId", "day"],
        F.count(F.lit(1)).alias("records"),
        F.sum("quantity").cast("bigint").alias("totalOunces"),
        F.sum(F.when(F.col("wasteType").eqNullSafe(PRE_CONSUMER), F.col("quantity")))
        .cast("bigint")
        .alias("preConsumerOunces"),
    )


# Modified z-score above which a store's day counts as unusual (Iglewicz and Hoaglin).
UNUSUAL_DAY_Z = 3.5
# Scales the median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE = 0.6745


def unusual_waste_days(records: DataFrame, threshold: float = UNUSUAL_DAY_Z) -> DataFrame:
    """Store-days whose ounces are far above the store's typical day, for follow-up.

    Each store's daily totals (over valid timestamps and non-null quantities)
    are compared with the exact median of its daily totals by the modified
    z-score 0.6745 * (ounces - median) / MAD, MAD being the median absolute
    deviation; days scoring above `threshold` are returned. A store whose MAD
    is zero (most days alike) has no score. Medians and deviations are window
    aggregates over each store's daily totals, so a group holds one row per
    recorded day of one store, however many records the store has, and there
    is no join.
    """
    daily = _totals_by_valid_time(
        records.filter(F.col("storeId").isNotNull() & F.col("quantity").isNotNull()),
        "day",
        ["storeId", "day"],
        F.sum("quantity").cast("bigint").alias("totalOunces"),
    )
    store = Window.partitionBy("storeId")
    with_median = daily.withColumn("medianOunces", F.percentile("totalOunces", F.lit(0.5)).over(store))
    deviation = F.abs(F.col("totalOunces") - F.col("medianOunces"))
    with_mad = with_median.withColumn("madOunces", F.percentile(deviation, F.lit(0.5)).over(store))
    z = F.lit(_MAD_SCALE) * (F.col("totalOunces") - F.col("medianOunces")) / F.col("madOunces")
    return (
        with_mad.filter(F.col("madOunces") > 0)
        .withColumn("modifiedZ", z)
        .filter(F.col("modifiedZ") > F.lit(float(threshold)))
        .select("storeId", "day", "totalOunces", "medianOunces", "madOunces", "modifiedZ")
    )


def hourly_waste_profile(records: DataFrame) -> DataFrame:
    """Records and ounces per hour of day and waste type, over valid timestamps."""
    return _totals_by_valid_time(
        records,
        "hour",
        ["hour", "wasteType"],
        F.count(F.lit(1)).alias("records"),
        F.sum("quantity").cast("bigint").alias("totalOunces"),
    )


def weekday_waste_profile(records: DataFrame) -> DataFrame:
    """Records and ounces per ISO day of week (1 = Monday) and waste type, with the
    number of calendar days behind each figure and the ounces per such day.

    Raw weekday totals favour weekdays that occur more often in the span (or
    on which more days were recorded), so the profile also gives `days`, the
    calendar dates of that weekday with at least one record of the waste type,
    and avgOuncesPerDay = totalOunces / days. Only valid timestamps count.
    Records are first summed per (date, waste type), a partial aggregation to
    at most a few thousand rows, and the weekday figures come from that table.
    """
    per_day = _totals_by_valid_time(
        records,
        "day",
        ["day", "wasteType"],
        F.count(F.lit(1)).alias("records"),
        F.sum("quantity").cast("bigint").alias("ounces"),
    )
    return (
        per_day.groupBy(
            (F.weekday("day") + 1).alias("dayOfWeek"), F.date_format("day", "EEEE").alias("dayName"), "wasteType"
        )
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("records").cast("bigint").alias("records"),
            F.sum("ounces").cast("bigint").alias("totalOunces"),
        )
        .withColumn("avgOuncesPerDay", F.col("totalOunces") / F.col("days"))
    )


def recording_gaps_by_store(records: DataFrame) -> DataFrame:
    """Calendar months with no record between a store's first and last recorded month.

    Each store's distinct months are ordered and every pair of neighbours more
    than one month apart emits the months between them, so the work is
    proportional to the months present plus the gaps found.
    """
    months = (
        _calendar_rows(records)
        .filter(F.col("storeId").isNotNull())
        .select("storeId", (F.col("year").cast("int") * 12 + F.col("month").cast("int") - 1).alias("m"))
        .distinct()
    )
    w = Window.partitionBy("storeId").orderBy("m")
    gaps = months.withColumn("next_m", F.lead("m").over(w)).filter(F.col("next_m") - F.col("m") > 1)
    missing = gaps.select("storeId", F.explode(F.sequence(F.col("m") + 1, F.col("next_m") - 1)).alias("g"))
    return missing.select(
        "storeId",
        F.lpad((F.floor(F.col("g") / 12)).cast("string"), 4, "0").alias("year"),
        F.format_string("%02d", (F.col("g") % 12 + 1).cast("int")).alias("month"),
    )


def zero_filled_store_months(records: DataFrame) -> DataFrame:
    """Dense monthly series per store: records and ounces for every calendar month
    from the store's first to its last recorded month, months without records
    included as zeros.

    Dashboards plot one point per month; a month missing from the totals would
    otherwise be drawn as a straight line between its neighbours. Only rows with
    a store, a four-digit year text and a month text '01'-'12' count. A recorded
    month whose quantities are all null keeps a null totalOunces; a month
    without records has records 0 and totalOunces 0.

    Totals are aggregated per (store, month) first. A window over each store's
    months (a few dozen rows per store, never raw records) then pairs each
    month with the next recorded one, and each month emits itself plus the
    empty months up to that neighbour, so there is no join and no grid of all
    stores by all months.
    """
    month_index = F.col("year").cast("int") * 12 + F.col("month").cast("int") - 1
    monthly = (
        _calendar_rows(records)
        .filter(F.col("storeId").isNotNull())
        .groupBy("storeId", month_index.alias("m"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("quantity").cast("bigint").alias("totalOunces"))
    )
    w = Window.partitionBy("storeId").orderBy("m")
    next_m = F.lead("m").over(w)
    spans = monthly.withColumn("last_m", F.coalesce(next_m - 1, F.col("m")))
    series = spans.select(
        "storeId", "m", "records", "totalOunces", F.explode(F.sequence(F.col("m"), F.col("last_m"))).alias("g")
    )
    recorded = F.col("g") == F.col("m")
    return series.select(
        "storeId",
        F.lpad(F.floor(F.col("g") / 12).cast("string"), 4, "0").alias("year"),
        F.format_string("%02d", (F.col("g") % 12 + 1).cast("int")).alias("month"),
        F.when(recorded, F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
        F.when(recorded, F.col("totalOunces")).otherwise(F.lit(0)).cast("bigint").alias("totalOunces"),
    )


# Reference SQL (DuckDB, over a view named waste_records) of the time views.
_CALENDAR_ROWS = """
  SELECT *, substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month FROM waste_records
  WHERE regexp_matches(substring(timestamp, 7, 4), '^[0-9]{4}$')
    AND substring(timestamp, 1, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
"""

# Valid record timestamps: shape, real date, hour 0-23, minute and second 0-59.
_VALID_TIMESTAMPS = r"""
  SELECT *, try_strptime(substring(timestamp, 1, 10), '%m/%d/%Y')::DATE AS day,
         TRY_CAST(regexp_extract(timestamp, ' ([0-9]{1,2}):', 1) AS INTEGER) AS hour
  FROM waste_records
  WHERE regexp_matches(timestamp, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
    AND try_strptime(substring(timestamp, 1, 10), '%m/%d/%Y') IS NOT NULL
    AND TRY_CAST(regexp_extract(timestamp, ' ([0-9]{1,2}):', 1) AS INTEGER) <= 23
    AND TRY_CAST(regexp_extract(timestamp, ':([0-9]{1,2}):', 1) AS INTEGER) <= 59
    AND TRY_CAST(regexp_extract(timestamp, ':([0-9]{1,2})$', 1) AS INTEGER) <= 59
"""

MONTH_WASTE_TYPE_TRENDS_SQL = """
SELECT substring(timestamp, 7, 4) AS year, substring(timestamp, 1, 2) AS month, wasteType,
       count(*) AS records, CAST(sum(quantity) AS BIGINT) AS totalOunces
FROM waste_records GROUP BY ALL
"""

YEAR_TO_DATE_OUNCES_SQL = (
    "WITH c AS (" + _CALENDAR_ROWS + """),
m AS (SELECT year, month, CAST(sum(quantity) AS BIGINT) AS monthQuantity FROM c GROUP BY year, month)
SELECT year, month, monthQuantity,
       CAST(sum(monthQuantity) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS yearToDate
FROM m
"""
)

CATEGORY_YEAR_OVER_YEAR_SQL = """
WITH y AS (
  SELECT foodCategory, substring(timestamp, 7, 4) AS year, CAST(sum(quantity) AS BIGINT) AS totalQuantity
  FROM waste_records WHERE regexp_matches(substring(timestamp, 7, 4), '^[0-9]{4}$') GROUP BY ALL)
SELECT a.foodCategory, a.year, a.totalQuantity, b.totalQuantity AS priorYearQuantity,
       a.totalQuantity - b.totalQuantity AS change
FROM y a LEFT JOIN y b
  ON a.foodCategory IS NOT DISTINCT FROM b.foodCategory AND CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) - 1
"""

STORE_DAY_TOTALS_SQL = (
    "WITH v AS (" + _VALID_TIMESTAMPS + """)
SELECT storeId, day, count(*) AS records, CAST(sum(quantity) AS BIGINT) AS totalOunces,
       CAST(sum(CASE WHEN wasteType = 'Pre-consumer' THEN quantity END) AS BIGINT) AS preConsumerOunces
FROM v WHERE storeId IS NOT NULL GROUP BY storeId, day
"""
)

HOUR_OF_DAY_TOTALS_SQL = (
    "WITH v AS (" + _VALID_TIMESTAMPS + """)
SELECT hour, wasteType, count(*) AS records, CAST(sum(quantity) AS BIGINT) AS totalOunces
FROM v GROUP BY hour, wasteType
"""
)

STORE_MONTH_GAPS_SQL = (
    "WITH c AS (" + _CALENDAR_ROWS + """),
m AS (SELECT DISTINCT storeId, CAST(year AS INTEGER) * 12 + CAST(month AS INTEGER) - 1 AS m FROM c
      WHERE storeId IS NOT NULL),
b AS (SELECT storeId, min(m) AS lo, max(m) AS hi FROM m GROUP BY storeId),
g AS (SELECT storeId, unnest(generate_series(lo, hi)) AS m FROM b)
SELECT g.storeId, lpad(CAST(g.m // 12 AS VARCHAR), 4, '0') AS year, lpad(CAST(g.m % 12 + 1 AS VARCHAR), 2, '0') AS month
FROM g ANTI JOIN m ON g.storeId = m.storeId AND g.m = m.m
"""
)

STORE_MONTH_SERIES_SQL = (
    "WITH c AS (" + _CALENDAR_ROWS + """),
m AS (SELECT storeId, CAST(year AS INTEGER) * 12 + CAST(month AS INTEGER) - 1 AS m, count(*) AS records,
             CAST(sum(quantity) AS BIGINT) AS totalOunces
      FROM c WHERE storeId IS NOT NULL GROUP BY ALL),
b AS (SELECT storeId, min(m) AS lo, max(m) AS hi FROM m GROUP BY storeId),
g AS (SELECT storeId, unnest(generate_series(lo, hi)) AS m FROM b)
SELECT g.storeId, lpad(CAST(g.m // 12 AS VARCHAR), 4, '0') AS year, lpad(CAST(g.m % 12 + 1 AS VARCHAR), 2, '0') AS month,
       coalesce(m.records, 0) AS records, CASE WHEN m.records IS NULL THEN 0 ELSE m.totalOunces END AS totalOunces
FROM g LEFT JOIN m ON g.storeId = m.storeId AND g.m = m.m
"""
)

WEEKDAY_PROFILE_SQL = (
    "WITH v AS (" + _VALID_TIMESTAMPS + """),
d AS (SELECT day, wasteType, count(*) AS records, sum(quantity) AS ounces FROM v GROUP BY day, wasteType)
SELECT CAST(isodow(day) AS INTEGER) AS dayOfWeek, dayname(day) AS dayName, wasteType, count(*) AS days,
       CAST(sum(records) AS BIGINT) AS records, CAST(sum(ounces) AS BIGINT) AS totalOunces,
       CAST(sum(ounces) AS DOUBLE) / count(*) AS avgOuncesPerDay
FROM d GROUP BY ALL
"""
)

UNUSUAL_DAYS_SQL = (
    "WITH v AS (" + _VALID_TIMESTAMPS + """),
d AS (SELECT storeId, day, CAST(sum(quantity) AS BIGINT) AS totalOunces FROM v
      WHERE storeId IS NOT NULL AND quantity IS NOT NULL GROUP BY storeId, day),
m AS (SELECT *, quantile_cont(totalOunces, 0.5) OVER (PARTITION BY storeId) AS medianOunces FROM d),
a AS (SELECT *, quantile_cont(abs(totalOunces - medianOunces), 0.5) OVER (PARTITION BY storeId) AS madOunces FROM m),
z AS (SELECT *, 0.6745 * (totalOunces - medianOunces) / madOunces AS modifiedZ FROM a WHERE madOunces > 0)
SELECT storeId, day, totalOunces, medianOunces, madOunces, modifiedZ FROM z WHERE modifiedZ > """
    + str(UNUSUAL_DAY_Z)
    + "\n"
)

"""Next-month waste forecast per store from its monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.period import is_calendar_month, is_four_digit_year, validate_period
from wastelens.operators.filters import with_period

# Months of history, counted back from a store's last recorded month, that the trend is fitted on.
HISTORY_MONTHS = 12


def store_monthly_series(records: DataFrame) -> DataFrame:
    """Ounces per store and calendar month, with a month index (year * 12 + month - 1)."""
    return (
        with_period(records)
        .filter(
            F.col("storeId").isNotNull()
            & is_four_digit_year("year")
            & is_calendar_month("month")
            & F.col("quantity").isNotNull()
        )
        .groupBy("storeId", (F.col("year").cast("int") * 12 + F.col("month").cast("int") - 1).alias("m"))
        .agg(F.sum("quantity").cast("bigint").alias("ounces"))
    )


def waste_forecast_by_store(
    records: DataFrame, year: int, month: int, history_months: int = HISTORY_MONTHS
) -> DataFrame:
    """Forecast each store's ounces for one coming month, the same for all stores.

    A least-squares line through the store's monthly totals of the `history_months`
    months before is extended to that month. Months without records count as zero
    from the store's first recorded month on, so a store that stopped recording
    fades out; records dated in the forecast month or later are ignored. With a
    single month of history the forecast is that month's total. Forecasts are
    clipped at zero. The records are scanned once: a partial aggregation sums the
    series, and a window over each store's months (a few dozen rows per store)
    fills in the empty ones.
    """
    if history_months < 1:
        raise ValueError("history_months must be positive")
    validate_period(year, month)
    target = year * 12 + month - 1
    series = store_monthly_series(records).where(F.col("m") < target)
    # Each recorded month stands for itself and the empty months up to the next recorded one.
    upto = F.coalesce(F.lead("m").over(Window.partitionBy("storeId").orderBy("m")), F.lit(target)) - 1
    since = F.greatest(F.col("m"), F.lit(target - history_months))
    spans = series.withColumns({"since": since, "upto": upto}).where("since <= upto")
    filled = spans.select("storeId", "m", "ounces", F.explode(F.sequence("since", "upto")).alias("at"))
    ounces = F.when(F.col("at") == F.col("m"), F.col("ounces")).otherwise(0).cast("double")
    fit = filled.withColumn("ounces", ounces).groupBy("storeId").agg(
        F.count(F.lit(1)).cast("int").alias("historyMonths"),
        F.regr_slope("ounces", F.col("at").cast("double")).alias("slope"),
        F.regr_intercept("ounces", F.col("at").cast("double")).alias("intercept"),
        F.avg("ounces").alias("mean"),
    )
    line = F.coalesce(F.col("intercept") + F.col("slope") * float(target), F.col("mean"))
    return fit.select(
        "storeId",
        F.lit(f"{year:04d}").alias("year"),
        F.lit(f"{month:02d}").alias("month"),
        F.greatest(line, F.lit(0.0)).alias("forecastOunces"),
        "historyMonths",
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("trendPerMonth"),
    )

"""Runnable jobs: each reads the tables of a data folder and returns its result.

Every function takes `(spark, tables_dir)`, where `tables_dir` holds the
Parquet tables `waste_records`, `waste_feed`, `report_requests` and `meals_served`, and
returns a DataFrame over the whole tables. Parameters that a caller would
normally choose (a year, a month, a top-k) take the defaults documented on
each job. Jobs that write files put them in a fresh folder under the shared
folder named by `spark.checkpoint.dir` and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from wastelens.operators import (
    approx,
    filters,
    forecast,
    meals,
    patterns,
    profiles,
    quality,
    ranking,
    recordings,
    spellings,
    stores,
    timeline,
    totals,
)
from wastelens.operators.generate import generate_records as _generate
from wastelens.plans import feed as feed_plans
from wastelens.plans import report as report_plans
from wastelens.plans import requests as request_plans
from wastelens.plans import restatement
from wastelens.session import new_output_dir
from wastelens.sinks.files import write_csv_directory, write_partitioned_parquet, write_single_csv
from wastelens.sources.csv import read_csv_output
from wastelens.sources.tables import read_dated_parquet, read_table

# Period used by jobs that need one year or one month.
DEFAULT_YEAR = 2021
DEFAULT_MONTH = 3
# Month that the forecast job looks at.
COMING_YEAR = 2022
COMING_MONTH = 1
# Labels kept by the label-filter jobs.
DEFAULT_FOOD_CATEGORIES = ("Prepared Meal", "Fruit, Vegetables & Herbs")
DEFAULT_LOSS_REASONS = ("Expiration", "Customer Meal Disposal")
# Seed of the synthetic record jobs.
DEFAULT_SEED = 42


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "waste_records")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "waste_feed")


# --- record-level steps -----------------------------------------------------


def with_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its year and month text appended."""
    return filters.with_period(_records(spark, tables_dir))


def filter_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Dated records of one year (default 2021) by the year text of the timestamp."""
    return filters.filter_year(filters.with_period(_records(spark, tables_dir)), year)


def filter_month_all_years(spark: SparkSession, tables_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Dated records of one calendar month (default March) in every year."""
    return filters.filter_month(filters.with_period(_records(spark, tables_dir)), month)


def pre_consumer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All exactly pre-consumer records: the all-time preConsumerWasteRecords table."""
    return filters.pre_consumer_records(_records(spark, tables_dir))


def post_consumer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All exactly post-consumer records: the all-time postConsumerWasteRecords table."""
    return filters.post_consumer_records(_records(spark, tables_dir))


def filter_food_category(spark: SparkSession, tables_dir: str, categories=DEFAULT_FOOD_CATEGORIES) -> DataFrame:
    """Records of the chosen food categories (exact text)."""
    return filters.filter_food_category(_records(spark, tables_dir), categories)


def filter_loss_reason(spark: SparkSession, tables_dir: str, reasons=DEFAULT_LOSS_REASONS) -> DataFrame:
    """Records of the chosen loss reasons (exact text)."""
    return filters.filter_loss_reason(_records(spark, tables_dir), reasons)


def classify_waste_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the waste type its category implies."""
    return filters.classify_waste_type(_records(spark, tables_dir))


def assign_loss_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the loss reason its waste type implies."""
    return filters.assign_loss_reason(_records(spark, tables_dir))


def preview_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 20-row sample of dated records, as printed before the period prompt."""
    return filters.preview_records(_records(spark, tables_dir), 20)


# --- totals -------------------------------------------------------------------


def total_by_waste_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time ounces per waste type."""
    return totals.total_by_waste_type(_records(spark, tables_dir))


def total_by_food_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time ounces per food category."""
    return totals.total_by_food_category(_records(spark, tables_dir))


def total_by_loss_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time ounces per loss reason."""
    return totals.total_by_loss_reason(_records(spark, tables_dir))


def convert_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ounces per waste type in pounds, short tons and kilograms."""
    return totals.convert_units(_records(spark, tables_dir))


def category_share_of_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each food category's ounces and share of all ounces."""
    return totals.category_share_of_waste(_records(spark, tables_dir))


def category_reason_matrix(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Records and ounces per (foodCategory, lossReason) for a period (default all time)."""
    return totals.category_reason_matrix(filters.filter_period(_records(spark, tables_dir), year, month))


def waste_summary(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The report's three totals as one table for a period (default all time)."""
    return report_plans.waste_summary(_records(spark, tables_dir), year, month)


def waste_report_per_store(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The report's totals for every store for a period (default all time)."""
    return report_plans.store_report(_records(spark, tables_dir), year, month)


def store_monthly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store's monthly report totals in one pass."""
    return report_plans.store_monthly_reports(_records(spark, tables_dir))


def monthly_reports_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's report totals in one pass."""
    return report_plans.monthly_reports_all_periods(_records(spark, tables_dir))


# --- stores, time and quality ---------------------------------------------------


def store_waste_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: records and pre-, post-, other and total ounces."""
    return stores.store_waste_totals(_records(spark, tables_dir))


def store_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and ounces per store and period text."""
    return stores.store_monthly_totals(_records(spark, tables_dir))


def recorder_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and ounces per store and employee."""
    return stores.recorder_activity(_records(spark, tables_dir))


def top_loss_reasons_per_store(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each store's top k (default 3) loss reasons by ounces."""
    return stores.top_loss_reasons_per_store(_records(spark, tables_dir), k)


def top_stores_by_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top k (default 10) stores by ounces in each calendar month."""
    return stores.top_stores_by_month(_records(spark, tables_dir), k)


def heaviest_disposals(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n (default 5) heaviest disposals of each calendar month."""
    return ranking.heaviest_disposals(_records(spark, tables_dir), n)


def monthly_waste_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and ounces per year, month and waste type."""
    return timeline.monthly_waste_trend(_records(spark, tables_dir))


def cumulative_monthly_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ounces per calendar month with the year-to-date running total."""
    return timeline.cumulative_monthly_waste(_records(spark, tables_dir))


def year_over_year_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's yearly ounces against the year before."""
    return timeline.year_over_year_by_category(_records(spark, tables_dir))


def daily_waste_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and real calendar day: records, ounces and pre-consumer ounces."""
    return timeline.daily_waste_totals(_records(spark, tables_dir))


def unusual_waste_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-days whose ounces score above 3.5 on the modified z-score of the store's days."""
    return timeline.unusual_waste_days(_records(spark, tables_dir))


def hourly_waste_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and ounces per hour of day and waste type."""
    return timeline.hourly_waste_profile(_records(spark, tables_dir))


def weekday_waste_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, ounces, days and ounces per day for each day of week and waste type."""
    return timeline.weekday_waste_profile(_records(spark, tables_dir))


def recording_gaps_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without any record inside each store's recorded span."""
    return timeline.recording_gaps_by_store(_records(spark, tables_dir))


def store_month_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, every month from its first to last recorded month, empty months as zeros."""
    return timeline.zero_filled_store_months(_records(spark, tables_dir))


def label_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with each data-quality issue, per column."""
    return quality.label_quality_audit(_records(spark, tables_dir))


def recorder_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and employee: records and those with timestamp, label or quantity issues."""
    return quality.recorder_data_quality(_records(spark, tables_dir))


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records entered more than once, with their number of copies."""
    return quality.duplicate_records_report(_records(spark, tables_dir))


def approx_quantity_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile ounces per category."""
    return approx.approx_quantity_percentiles_by_category(_records(spark, tables_dir))


def approx_distinct_recorders_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employees recording at each store."""
    return approx.approx_distinct_recorders_by_store(_records(spark, tables_dir))


def waste_forecast_by_store(
    spark: SparkSession, tables_dir: str, year: int = COMING_YEAR, month: int = COMING_MONTH
) -> DataFrame:
    """Each store's forecast ounces for the month after its last recorded month."""
    return forecast.waste_forecast_by_store(_records(spark, tables_dir), year, month)


# --- synthetic records ------------------------------------------------------------


def generate_records(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many synthetic records as waste_records holds rows (only its size is used)."""
    n = _records(spark, tables_dir).count()
    return _generate(spark, n, seed)


def run_mock_records_job(spark: SparkSession, n: int, output_dir: str, seed: int = DEFAULT_SEED) -> str:
    """Write `n` synthetic records as `<output_dir>/mockdata.csv`; refuse an existing folder."""
    from wastelens.sinks.files import OutputExistsError, path_exists

    if path_exists(spark, output_dir):
        raise OutputExistsError(f"output folder exists: {output_dir}")
    target = os.path.join(output_dir, "mockdata.csv")
    write_single_csv(_generate(spark, n, seed), target)
    return target


def mock_records_job(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate as many records as waste_records holds into one mockdata.csv and read it back."""
    n = _records(spark, tables_dir).count()
    target = run_mock_records_job(spark, n, new_output_dir(spark, "mock-records"), seed)
    return read_csv_output(spark, target)


# --- sinks ------------------------------------------------------------------------------


def csv_single_file_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all records as one headerless CSV file and read it back."""
    target = os.path.join(new_output_dir(spark, "single-csv"), "records.csv")
    write_single_csv(_records(spark, tables_dir), target)
    return read_csv_output(spark, target)


def csv_directory_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all records as a directory of headerless CSV part files and read it back."""
    target = new_output_dir(spark, "csv-directory")
    write_csv_directory(_records(spark, tables_dir), target)
    return read_csv_output(spark, target)


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write dated records as Parquet partitioned by year and month text and read them back."""
    target = new_output_dir(spark, "dated-parquet")
    write_partitioned_parquet(filters.with_period(_records(spark, tables_dir)), target)
    return read_dated_parquet(spark, target)


def report_tables_parquet(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Write a period's five report tables as Parquet (default all time); read the totals back."""
    report = report_plans.build_report(_records(spark, tables_dir), year, month)
    targets = report_plans.write_report_parquet(report, new_output_dir(spark, "report-parquet"))
    return report_plans.read_report_totals(spark, targets)


# --- labels and meals ---------------------------------------------------------------


def repair_label_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its labels in one standard spelling."""
    return spellings.repair_label_spellings(_records(spark, tables_dir))


def misspelt_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that are probably misspelt, each with the label that was probably meant."""
    return spellings.misspelt_labels(_records(spark, tables_dir))


def double_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disposals that two employees recorded within 10 minutes, each with the record before it."""
    return recordings.double_entries(_records(spark, tables_dir))


def recording_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's stretches of recording without a pause of over 30 minutes."""
    return recordings.recording_sessions(_records(spark, tables_dir))


def waste_level_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's periods of steady waste, parted where its level changed for good."""
    return patterns.waste_level_periods(_records(spark, tables_dir))


def loss_reasons_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss reasons that strike the same store on the same day, and how much more often than by chance."""
    return patterns.loss_reasons_together(_records(spark, tables_dir))


def store_profile_any_period(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2021, 3, 1),
    last_day: dt.date = dt.date(2021, 5, 31),
) -> DataFrame:
    """Write daily summaries of all stores, and answer a span of days (default March to May 2021) from them."""
    path = new_output_dir(spark, "daily-profiles")
    profiles.write_daily_profiles(_records(spark, tables_dir), path)
    return profiles.store_profiles(spark, path, first_day, last_day)


def store_waste_per_meal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's monthly ounces of waste in relation to the meals it served."""
    return meals.store_waste_per_meal(_records(spark, tables_dir), read_table(spark, tables_dir, "meals_served"))


def waste_reduction_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ounces per store and food category beyond the median store's for as many meals."""
    return meals.waste_reduction_potential(_records(spark, tables_dir), read_table(spark, tables_dir, "meals_served"))


def waste_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each store's monthly change in waste comes from meals served, and how much from waste per meal."""
    return meals.waste_change_drivers(_records(spark, tables_dir), read_table(spark, tables_dir, "meals_served"))


# --- report requests ----------------------------------------------------------------


def report_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report request's mode and period keys from its typed answers."""
    return request_plans.report_request_validation(read_table(spark, tables_dir, "report_requests"))


def outdated_report_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose answer has changed because records of their period arrived later."""
    return request_plans.outdated_report_answers(
        read_table(spark, tables_dir, "report_requests"), _feed(spark, tables_dir)
    )


def reports_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report totals of every valid request, in one job."""
    return request_plans.reports_for_requests(
        read_table(spark, tables_dir, "report_requests"), _records(spark, tables_dir)
    )


# --- delivered feed ------------------------------------------------------------------


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: its store and date, first arrival, lines and days late."""
    return feed_plans.feed_arrival_lag(_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every feed line, write accepted and quarantined lines, return the quarantine."""
    target = feed_plans.write_validated_feed(_feed(spark, tables_dir), new_output_dir(spark, "validated-feed"))
    return feed_plans.read_validated_feed(spark, target, "quarantined").select(
        "file_name", "line_no", "line", "reason"
    )


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, accepted and quarantined lines, accepted ounces."""
    return feed_plans.feed_file_audit(_feed(spark, tables_dir))


def feed_quality_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending store: files, lines, quarantined lines and share, accepted ounces, late and undated files."""
    return feed_plans.feed_quality_by_store(_feed(spark, tables_dir))


def late_delivery_by_month(spark: SparkSession, tables_dir: str, late_after_days: int = 2) -> DataFrame:
    """Per month: records and ounces delivered more than two days after the month ended."""
    return feed_plans.late_delivery_by_month(_feed(spark, tables_dir), late_after_days)


def resent_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files repeating an earlier file line for line, with the file they repeat."""
    return feed_plans.resent_file_detection(_feed(spark, tables_dir))


# --- the report job over typed records ----------------------------------------------


def restated_monthly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delivered records without resent files and label faults; compare all months' reports."""
    feed = _feed(spark, tables_dir)
    path = restatement.write_corrected_records(feed, new_output_dir(spark, "corrected-records"))
    return restatement.restated_monthly_reports(restatement.accepted_records(feed), spark.read.parquet(path))


def expected_final_month_totals(
    spark: SparkSession, tables_dir: str, closing_year: int = 2021, closing_month: int = 12
) -> DataFrame:
    """What each month's waste will total once late files are in, as seen after a month (default December 2021)."""
    return restatement.expected_final_month_totals(_feed(spark, tables_dir), closing_year, closing_month)


def _report_job(spark: SparkSession, tables_dir: str, name: str, year: int | None, month: int | None) -> DataFrame:
    report = report_plans.build_report(_records(spark, tables_dir), year, month)
    report_plans.write_report_csv(report, new_output_dir(spark, name), single_file_extracts=False)
    return report.summary


def report_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the all-time report's totals as CSV files and its extracts as folders of them; return the totals."""
    return _report_job(spark, tables_dir, "report-all-time", None, None)


def report_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write one year's report (default 2021) as the all-time report is written; return its totals."""
    return _report_job(spark, tables_dir, "report-year", year, None)


def report_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Write one month's report (default March 2021) as the all-time report is written; return its totals."""
    return _report_job(spark, tables_dir, "report-month", year, month)

"""Physical plan properties: pruning, pushdown, partial aggregation, no Python in the hot path."""

import os

import pytest

from wastelens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _all_plans(df) -> str:
    """The final adaptive plan after a run (without the initial plan that follows it)."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


RECORD_JOBS = [
    "with_period", "filter_year", "pre_consumer_records", "classify_waste_type", "total_by_waste_type",
    "category_share_of_waste", "waste_summary", "monthly_reports_all_periods", "store_waste_totals",
    "top_loss_reasons_per_store", "top_stores_by_month", "heaviest_disposals", "cumulative_monthly_waste",
    "year_over_year_by_category", "daily_waste_totals", "hourly_waste_profile", "recording_gaps_by_store",
    "label_quality_audit", "duplicate_records_report", "approx_distinct_recorders_by_store",
    "approx_quantity_percentiles_by_category", "waste_forecast_by_store", "report_request_validation",
    "reports_for_requests", "feed_file_audit", "feed_arrival_lag", "resent_file_detection",
    "store_month_gap_fill", "recorder_data_quality", "weekday_waste_profile", "unusual_waste_days",
    "feed_quality_by_store",
]


@pytest.mark.parametrize("name", RECORD_JOBS)
def test_no_python_evaluation(spark, tables, name):
    plan = _all_plans(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_totals_read_only_needed_columns_and_aggregate_partially(spark, tables):
    plan = _all_plans(jobs.total_by_waste_type(spark, tables))
    assert "ReadSchema: struct<wasteType:string,quantity:int>" in plan or "[wasteType#" in plan
    assert "partial_sum" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "timestamp" not in scan and "recordedBy" not in scan


def test_extract_filter_reaches_the_scan(spark, tables):
    plan = _all_plans(jobs.pre_consumer_records(spark, tables))
    assert "PushedFilters: [IsNotNull(wasteType), EqualTo(wasteType,Pre-consumer)]" in plan


def test_summary_scans_once(spark, tables):
    plan = _all_plans(jobs.waste_summary(spark, tables, 2021, 3))
    assert plan.count("FileScan parquet") == 1
    assert "partial_sum" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, tables):
    plan = _all_plans(jobs.heaviest_disposals(spark, tables))
    assert "WindowGroupLimit" in plan
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle


def _distinct_scans(df) -> dict[str, int]:
    """Table name to number of distinct scans of it in the executed plan.

    A cached relation prints its plan more than once; those copies share
    their attribute ids and count once.
    """
    import re

    scans = set(re.findall(r"FileScan parquet (\[[^\]]*\]).*?Location: \w+\([^)]*\)\[([^\]]*)\]", _all_plans(df)))
    counts: dict[str, int] = {}
    for _, location in scans:
        table = os.path.basename(location.rstrip("/"))
        counts[table] = counts.get(table, 0) + 1
    return counts


@pytest.mark.parametrize("name", ["category_share_of_waste", "reports_for_requests"])
def test_results_read_stored_totals_and_no_records_again(spark, tables, name):
    assert "waste_records.parquet" not in _distinct_scans(getattr(jobs, name)(spark, tables))


@pytest.mark.parametrize(
    "name,table",
    [
        ("waste_forecast_by_store", "waste_records.parquet"),
        ("store_month_gap_fill", "waste_records.parquet"),
        ("unusual_waste_days", "waste_records.parquet"),
        ("feed_quality_by_store", "waste_feed.parquet"),
    ],
)
def test_records_are_scanned_once(spark, tables, name, table):
    assert _distinct_scans(getattr(jobs, name)(spark, tables))[table] == 1


def test_resend_detection_scans_the_feed_twice_at_most(spark, tables):
    assert _distinct_scans(jobs.resent_file_detection(spark, tables))["waste_feed.parquet"] <= 2

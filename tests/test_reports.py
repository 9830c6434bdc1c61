import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import CORE_CSV, DIRTY_CSV, write_text
from wastelens.plans.report import build_report, waste_summary, write_report_csv
from wastelens.sources.csv import read_waste_csv


def _totals(summary, dimension):
    rows = summary.filter(F.col("dimension") == dimension).collect()
    return {r["label"]: r["totalQuantity"] for r in rows}


@pytest.fixture()
def core(spark, scratch):
    return read_waste_csv(spark, write_text(os.path.join(scratch, "core.csv"), CORE_CSV))


def test_core_all_time(core):
    s = waste_summary(core)
    assert _totals(s, "wasteType") == {"Pre-consumer": 434, "Post-consumer": 171}
    assert _totals(s, "foodCategory") == {
        "Dairy, Eggs & Cheese": 50, "Deli": 16, "Meat": 48, "Prepared Meal": 171, "Seafood": 320,
    }
    assert _totals(s, "lossReason") == {
        "Contamination": 1, "Customer Meal Disposal": 171, "Excess/over-order": 16,
        "Expiration": 47, "Improper Storage": 320, "Storage Failure": 50,
    }


def test_core_year(core):
    s = waste_summary(core, 2021)
    assert _totals(s, "wasteType") == {"Pre-consumer": 427, "Post-consumer": 160}
    assert _totals(s, "foodCategory")["Prepared Meal"] == 160
    assert _totals(s, "lossReason")["Expiration"] == 40


def test_core_month_breaks_down_pre_consumer_only(core):
    s = waste_summary(core, 2021, 3)
    assert _totals(s, "wasteType") == {"Pre-consumer": 91, "Post-consumer": 100}
    assert _totals(s, "foodCategory") == {"Dairy, Eggs & Cheese": 50, "Meat": 41}
    assert _totals(s, "lossReason") == {"Contamination": 1, "Expiration": 40, "Storage Failure": 50}
    # The override restores the all-rows breakdown.
    assert _totals(waste_summary(core, 2021, 3, breakdown_scope="all"), "foodCategory")["Prepared Meal"] == 100


def test_impossible_date_counts_as_february(core):
    s = waste_summary(core, 2021, 2)
    assert _totals(s, "wasteType") == {"Pre-consumer": 16}
    assert _totals(s, "foodCategory") == {"Deli": 16}


def test_extract_shapes(core):
    shapes = {}
    for period in [(None, None), (2021, None), (2021, 3), (2021, 2)]:
        r = build_report(core, *period)
        pre, post = r.tables["preConsumerWasteRecords"], r.tables["postConsumerWasteRecords"]
        shapes[period] = (pre.count(), len(pre.columns), post.count(), len(post.columns))
    assert shapes == {
        (None, None): (7, 7, 3, 7),
        (2021, None): (6, 9, 2, 9),
        (2021, 3): (4, 9, 1, 9),
        (2021, 2): (1, 9, 0, 9),
    }


def test_empty_year_gives_empty_tables(core):
    r = build_report(core, 1900)
    assert all(t.count() == 0 for t in r.tables.values())


def test_bad_periods_raise(core):
    with pytest.raises(ValueError):
        waste_summary(core, None, 3)
    with pytest.raises(ValueError):
        waste_summary(core, 2021, 13)
    with pytest.raises(ValueError):
        waste_summary(core, 2021, 0)


def test_dirty_lines_load_and_total(spark, scratch):
    dirty = read_waste_csv(spark, write_text(os.path.join(scratch, "dirty.csv"), DIRTY_CSV))
    assert dirty.count() == 13
    from wastelens.operators.filters import filter_year, with_period

    assert filter_year(with_period(dirty), 2021).count() == 9
    s = waste_summary(dirty)
    wt = _totals(s, "wasteType")
    assert wt == {"Pre-consumer": 29, " Pre-consumer": 11, "pre-consumer": 6, None: 7, "wasteType": None}
    assert _totals(s, "foodCategory") == {"Deli": 46, None: 7, "Meat": None, "Seafood": None, "foodCategory": None}
    assert _totals(s, "lossReason") == {"Expiration": 46, None: 7, "lossReason": None}


def test_monthly_type_totals_add_up_to_the_year(core):
    year = _totals(waste_summary(core, 2021), "wasteType")
    months = {}
    for m in range(1, 13):
        for k, v in _totals(waste_summary(core, 2021, m), "wasteType").items():
            months[k] = months.get(k, 0) + v
    assert months == year


def test_all_scope_totals_share_one_grand_total(core):
    s = waste_summary(core, 2021, 3, breakdown_scope="all")
    sums = {d: sum(v for v in _totals(s, d).values() if v is not None) for d in ("wasteType", "foodCategory", "lossReason")}
    assert len(set(sums.values())) == 1


def test_extracts_as_part_file_folders(spark, scratch):
    from tests.fixtures import odd_records

    out = os.path.join(scratch, "out")
    write_report_csv(build_report(odd_records(spark).repartition(3)), out, single_file_extracts=False)
    assert os.path.isdir(os.path.join(out, "preConsumerWasteRecords.csv"))
    assert os.path.isfile(os.path.join(out, "aggregateQuantity.csv"))
    back = read_waste_csv(spark, os.path.join(out, "preConsumerWasteRecords.csv"))
    assert back.count() == odd_records(spark).filter(F.col("wasteType") == "Pre-consumer").count()


def test_monthly_reports_per_store(spark, core):
    from wastelens.plans.report import store_monthly_reports

    rows = [
        ("03/01/2021 1:1:1", "Ann", 1, "Meat", "Pre-consumer", "Expiration", 4),
        ("03/09/2021 1:1:1", "Ann", 1, "Meat", "Pre-consumer", "Expiration", 5),
        ("03/09/2021 1:1:1", "Ann", 1, "Prepared Meal", "Post-consumer", "Customer Meal Disposal", 6),
        ("04/01/2021 1:1:1", "Bo", 2, "Deli", "Pre-consumer", "Contamination", None),
    ]
    found = store_monthly_reports(spark.createDataFrame(rows, core.schema)).collect()
    assert {tuple(r) for r in found} == {
        (1, "2021", "03", "wasteType", "Pre-consumer", 9), (1, "2021", "03", "wasteType", "Post-consumer", 6),
        (1, "2021", "03", "foodCategory", "Meat", 9), (1, "2021", "03", "lossReason", "Expiration", 9),
        (2, "2021", "04", "wasteType", "Pre-consumer", None), (2, "2021", "04", "foodCategory", "Deli", None),
        (2, "2021", "04", "lossReason", "Contamination", None),
    }
    assert len(found) == 7

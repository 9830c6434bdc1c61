"""Waste per meal and label repair against their reference SQL; outdated answers against brute force."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from wastelens import jobs
from wastelens.operators import meals, spellings

RECORD = "timestamp string, recordedBy string, storeId int, foodCategory string, wasteType string, lossReason string, quantity int"


def _rounded(rows) -> Counter:
    return Counter(tuple(float(f"{x:.9g}") if isinstance(x, float) else x for x in row) for row in rows)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.store_waste_per_meal, meals.WASTE_PER_MEAL_SQL),
        (jobs.waste_reduction_potential, meals.REDUCTION_POTENTIAL_SQL),
        (jobs.waste_change_drivers, meals.CHANGE_DRIVERS_SQL),
        (jobs.repair_label_spellings, spellings.ONE_SPELLING_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, test_data_dir, job, sql):
    folder = os.path.join(test_data_dir, "sf0.01")
    db = duckdb.connect()
    for name in ("waste_records", "meals_served"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    got = job(spark, folder)
    expected = db.sql(sql)
    assert got.columns == expected.columns
    assert _rounded(map(tuple, got.collect())) == _rounded(expected.fetchall())


def test_waste_per_meal_by_hand(spark):
    records = spark.createDataFrame(
        [("03/01/2021 10:0:0", "a", 1, "Deli", None, None, 30), ("13/01/2021 10:0:0", "a", 1, "Deli", None, None, 5)], RECORD
    )
    days = [(1, dt.date(2021, 3, 1), 10), (1, dt.date(2021, 3, 2), 7), (1, dt.date(2021, 3, 2), -2), (1, dt.date(2021, 3, 3), 0)]
    served = spark.createDataFrame([*days, (2, dt.date(2021, 3, 3), None)], "storeId long, day date, meals int")
    got = {tuple(row) for row in meals.store_waste_per_meal(records, served).collect()}
    assert got == {(1, "2021", "03", 30, 15, 2.0, 2, 1), (2, "2021", "03", None, None, None, 0, 0)}


def test_change_drivers_by_hand(spark):
    # The same waste per meal in January as in December; Deli only in December.
    wasted = [("12/31/2020 9:0:0", 1, "Soup", 30), ("12/01/2020 9:0:0", 1, "Deli", 10), ("01/02/2021 9:0:0", 1, "Soup", 70)]
    wasted += [("01/02/2021 9:0:0", 1, None, -7), ("01/02/2021 9:0:0", 1, "Bread", None), ("03/02/2021 9:0:0", 1, "Soup", 5)]
    records = spark.createDataFrame([(at, "a", store, food, None, None, n) for at, store, food, n in wasted], RECORD)
    days = [(1, dt.date(2020, 12, 5), 3), (1, dt.date(2021, 1, 5), 8), (1, dt.date(2021, 1, 6), -1), (1, dt.date(2021, 3, 5), 9)]
    served = spark.createDataFrame(days, "storeId long, day date, meals int")
    got = {tuple(row) for row in meals.waste_change_drivers(records, served).collect()}
    assert got == {
        (1, "2021", "01", "Soup", 70, 30, 40.0, 0.0),
        (1, "2021", "01", "Deli", 0, 10, 40 / 3, -70 / 3),
        (1, "2021", "01", None, -7, 0, 0.0, -7.0),
    }


def test_repaired_labels_by_hand(spark):
    labels = [
        ("prepared-meal", "PRE consumer", "Spoiled"),
        ("DELI", "post-consumer ", "customermeal disposal"),
        ("Deli", " - ", None),
        ("Café", "", "spoiled"),
        ("Cafe", "Other", "spoiled"),
    ]
    records = spark.createDataFrame([("t", "a", 1, *row, 1) for row in labels], RECORD)
    once = spellings.repair_label_spellings(records)
    assert Counter(tuple(row)[3:6] for row in once.collect()) == Counter(
        [
            ("Prepared Meal", "Pre-consumer", "spoiled"),
            ("DELI", "Post-consumer", "Customer Meal Disposal"),
            ("DELI", None, None),
            ("Café", None, "spoiled"),
            ("Cafe", "Other", "spoiled"),
        ]
    )
    assert Counter(spellings.repair_label_spellings(once).collect()) == Counter(once.collect())

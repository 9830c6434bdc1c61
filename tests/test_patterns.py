"""Daily profiles, level periods and reasons that strike together, against brute force."""

import datetime as dt
import math
import os
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from wastelens import jobs
from wastelens.operators import patterns, profiles
from wastelens.operators.spellings import repair_label_spellings
from wastelens.operators.timeline import daily_waste_totals
from wastelens.schema import RECORD_SCHEMA


def day_of(text):
    if not re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", text or ""):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %H:%M:%S").date()
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_of_any_span_are_close_to_exact(spark, test_data_dir, scratch, folder):
    records = spark.read.parquet(os.path.join(test_data_dir, folder, "waste_records.parquet"))
    profiles.write_daily_profiles(records, f"{scratch}/profiles")
    rows = records.select("timestamp", "storeId", "recordedBy", "quantity").collect()
    spans = [(dt.date(2021, 3, 1), dt.date(2021, 5, 31)), (dt.date(2021, 7, 4), dt.date(2021, 7, 4)), (dt.date(1900, 1, 1), dt.date(2100, 1, 1))]
    for first, last in spans:
        stores = defaultdict(list)
        for row in rows:
            if row.storeId is not None and (day := day_of(row.timestamp)) and first <= day <= last:
                stores[row.storeId].append(row)
        found = {row.storeId: row for row in profiles.store_profiles(spark, f"{scratch}/profiles", first, last).collect()}
        assert found.keys() == stores.keys()
        for store, own in stores.items():
            exact, got = len({r.recordedBy for r in own} - {None}), found[store]
            assert got.records == len(own)
            assert abs(got.approxRecorders - exact) <= (1 if exact < 20 else 0.05 * exact)
            values = sorted(r.quantity for r in own if r.quantity is not None)
            for share, value in zip((0.5, 0.9, 0.99), (got.p50, got.p90, got.p99), strict=True):
                if not values:
                    assert value is None
                    continue
                slack, wanted = max(1, 0.01 * len(values)), math.ceil(share * len(values))
                assert any(x == value and abs(n - wanted) <= slack for n, x in enumerate(values, 1))


def stretches(values, start=0):
    """The definition, word by word."""
    size = len(values)
    ranks = [(sum(x < v for x in values) * 2 + sum(x == v for x in values) + 1) / 2 for v in values]
    most, cut = 0, None
    for t in range(1, size):
        distance = abs(2 * sum(ranks[:t]) - t * (size + 1))
        if distance > most:
            most, cut = distance, t
    if cut and 2 * math.exp(-6 * most**2 / (size**3 + size**2)) < 0.001:
        return stretches(values[:cut], start) + stretches(values[cut:], start + cut)
    return [(start, start + size)]


def test_stretches_are_those_of_the_definition():
    draw = random.Random(6)
    planted = [draw.gauss(100, 5) for _ in range(60)] + [draw.gauss(130, 5) for _ in range(60)]
    series = [planted, [5] * 80, [3], [1, 2], [0] * 40 + [1] * 40 + [0] * 40]
    series += [[draw.randint(0, 9) + (n // 30) * draw.randint(0, 4) for n in range(120)] for _ in range(30)]
    for values in series:
        values = [int(v) for v in values]
        assert sorted(patterns.steady_stretches(patterns.np.array(values))) == stretches(values)
    assert len(stretches([int(v) for v in planted])) == 2 and len(stretches([5] * 80)) == 1


def test_level_periods_cover_each_store(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "odd")
    days = defaultdict(list)
    for row in daily_waste_totals(spark.read.parquet(f"{folder}/waste_records.parquet")).collect():
        if row.totalOunces is not None:
            days[row.storeId].append((row.day, row.totalOunces))
    want = []
    for store, own in days.items():
        own.sort()
        for start, end in stretches([ounces for _, ounces in own]):
            values = sorted(ounces for _, ounces in own[start:end])
            middle = (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2
            want.append((store, own[start][0], own[end - 1][0], end - start, middle))
    assert sorted(map(tuple, jobs.waste_level_periods(spark, folder).collect())) == sorted(want)


@pytest.mark.parametrize("folder, share", [("sf0.001", 0.01), ("odd", 0.02)])
def test_reasons_together_are_those_of_brute_force(spark, test_data_dir, folder, share):
    records = spark.read.parquet(os.path.join(test_data_dir, folder, "waste_records.parquet"))
    baskets = defaultdict(set)
    for row in repair_label_spellings(records).select("timestamp", "storeId", "lossReason").collect():
        if row.storeId is not None and row.lossReason is not None and (day := day_of(row.timestamp)):
            baskets[row.storeId, day].add(row.lossReason)
    total, single = len(baskets), defaultdict(int)
    for basket in baskets.values():
        for reason in basket:
            single[reason] += 1
    frequent = {reason for reason, count in single.items() if 100 * count >= round(100 * share) * total}
    counts = defaultdict(int)
    for basket in baskets.values():
        for size in range(2, len(basket & frequent) + 1):
            for reasons in combinations(sorted(basket & frequent), size):
                counts[reasons] += 1
    want = {reasons: count for reasons, count in counts.items() if 100 * count >= round(100 * share) * total}
    found = {tuple(row.reasons): row for row in patterns.loss_reasons_together(records, share).collect()}
    assert {reasons: row.storeDays for reasons, row in found.items()} == want and want
    for reasons, row in found.items():
        chance = math.prod(single[reason] / total for reason in reasons)
        assert math.isclose(row.lift, row.storeDays / total / chance)


def test_no_records_have_no_patterns(spark, scratch):
    empty = spark.createDataFrame([], RECORD_SCHEMA)
    assert patterns.loss_reasons_together(empty).count() == 0
    assert patterns.waste_level_periods(empty).count() == 0
    profiles.write_daily_profiles(empty, f"{scratch}/none")
    assert profiles.store_profiles(spark, f"{scratch}/none", dt.date(2020, 1, 1), dt.date(2022, 1, 1)).count() == 0

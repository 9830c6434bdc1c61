from collections import Counter

from pyspark.sql import functions as F

from wastelens import jobs
from wastelens.functions.timestamps import parse_record_timestamp
from wastelens.operators.generate import generate_records
from wastelens.schema import (
    GENERATOR_EMPLOYEES,
    GENERATOR_FOOD_CATEGORIES,
    GENERATOR_PRE_CONSUMER_REASONS,
    RECORD_SCHEMA,
)


def test_exact_count_and_schema(spark):
    for n in (0, 1, 20, 1001):
        df = generate_records(spark, n, seed=7)
        assert df.count() == n
    assert generate_records(spark, 5).schema.simpleString() == RECORD_SCHEMA.simpleString()


def test_same_rows_under_any_partitioning(spark):
    a = generate_records(spark, 3000, seed=42, num_partitions=1).collect()
    b = generate_records(spark, 3000, seed=42, num_partitions=13).collect()
    assert a == b
    assert generate_records(spark, 50, seed=1).collect() != generate_records(spark, 50, seed=2).collect()


def test_domains_and_rules(spark):
    df = generate_records(spark, 20000, seed=3).withColumn("t", parse_record_timestamp("timestamp"))
    rows = df.collect()
    assert all(r["recordedBy"] in GENERATOR_EMPLOYEES for r in rows)
    assert all(100 <= r["storeId"] <= 105 for r in rows)
    assert all(1 <= r["quantity"] <= 320 for r in rows)
    assert all(r["foodCategory"] in GENERATOR_FOOD_CATEGORIES for r in rows)
    for r in rows:
        if r["foodCategory"] == "Prepared Meal":
            assert (r["wasteType"], r["lossReason"]) == ("Post-consumer", "Customer Meal Disposal")
        else:
            assert r["wasteType"] == "Pre-consumer" and r["lossReason"] in GENERATOR_PRE_CONSUMER_REASONS
        ts = r["timestamp"]
        month, day, year = int(ts[:2]), int(ts[3:5]), int(ts[6:10])
        assert ts[2] == "/" and ts[5] == "/" and year in (2020, 2021) and 1 <= month <= 12
        assert day <= {2: 29, 4: 30, 6: 30, 9: 30, 11: 30}.get(month, 31)
        assert r["t"]["shape_ok"]
    # February 29 appears in both years, 2021 included.
    assert any(r["timestamp"].startswith("02/29/2021") for r in rows)


def test_uniform_shares(spark):
    n = 100000
    df = generate_records(spark, n, seed=11)
    for col, k in (("recordedBy", 6), ("storeId", 6), ("foodCategory", 15), ("quantity", 320)):
        counts = Counter(r[0] for r in df.groupBy(col).count().select(col, "count").collect() for _ in [0])
        shares = {r[col]: r["count"] / n for r in df.groupBy(col).count().collect()}
        assert len(shares) == k
        assert all(abs(s - 1 / k) <= 0.01 for s in shares.values())
    months = {r["m"]: r["count"] / n for r in df.groupBy(F.substring("timestamp", 1, 2).alias("m")).count().collect()}
    assert len(months) == 12 and all(abs(s - 1 / 12) <= 0.01 for s in months.values())


def test_mock_records_are_read_back_by_many_tasks(spark, scratch):
    generate_records(spark, 3_000).write.parquet(f"{scratch}/waste_records.parquet")
    try:
        # Small files make blocks of their own size otherwise.
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        back = jobs.mock_records_job(spark, scratch)
        assert back.rdd.getNumPartitions() > 1 or spark.sparkContext.defaultParallelism == 1
        assert back.count() == 3_000
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")

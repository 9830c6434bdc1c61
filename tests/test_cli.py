import os

import pytest

from tests.fixtures import CORE_CSV, write_text
from wastelens.cli import main
from wastelens.sources.csv import read_waste_csv


def test_job_command_runs_a_named_job(spark, scratch, test_data_dir):
    from wastelens.cli import job_names

    assert {"store_waste_totals", "heaviest_disposals", "feed_quarantine"} <= set(job_names())
    tables = os.path.join(test_data_dir, "sf0.001")
    out = os.path.join(scratch, "totals")
    assert main(["job", "store_waste_totals", tables, out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["storeId", "records", "preConsumerOunces", "postConsumerOunces", "otherOunces", "totalOunces"]
    assert back.agg({"records": "sum"}).first()[0] == spark.read.parquet(os.path.join(tables, "waste_records.parquet")).count()
    with pytest.raises(Exception):
        main(["job", "store_waste_totals", tables, out])
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", tables, os.path.join(scratch, "x")])


def test_report_command_with_extract_folders(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    write_text(os.path.join(src, "a.csv"), CORE_CSV)
    out = os.path.join(scratch, "out")
    assert main(["report", src, out, "--extract-folders"]) == 0
    assert os.path.isdir(os.path.join(out, "preConsumerWasteRecords.csv"))
    assert os.path.isfile(os.path.join(out, "aggregateQuantity.csv"))
    # Seven of the ten core rows, the repeated one twice, are pre-consumer.
    assert read_waste_csv(spark, os.path.join(out, "preConsumerWasteRecords.csv")).count() == 7


def test_job_command_passes_parameters(spark, scratch, test_data_dir):
    tables = os.path.join(test_data_dir, "sf0.001")
    out = os.path.join(scratch, "top2")
    assert main(["job", "top_stores_by_month", tables, out, "--param", "k=2"]) == 0
    per_month = spark.read.parquet(out).groupBy("year", "month").count().collect()
    assert per_month and max(r["count"] for r in per_month) == 2
    with pytest.raises(SystemExit):
        main(["job", "top_stores_by_month", tables, os.path.join(scratch, "bad"), "--param", "depth=2"])

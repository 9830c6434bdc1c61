from pyspark.sql import functions as F

from wastelens.functions.numbers import any_script_int, strict_int
from wastelens.functions.period import month_text, year_text
from wastelens.functions.timestamps import parse_record_timestamp


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_period_text_is_sliced(spark):
    ts = ["03/05/2021 9:7:3", "4/7/2021 1:1:1", "2021-04-08 01:01:01", "", None, "02/29/2021 1:1:1", "ü3/05/2021"]
    assert _one(spark, year_text(F.col("v")), ts) == ["2021", "21 1", "4-08", "", None, "2021", "2021"]
    assert _one(spark, month_text(F.col("v")), ts) == ["03", "4/", "20", "", None, "02", "ü3"]


def test_strict_int(spark):
    vals = ["7", "+7", "-7", " 7", "7 ", "1.5", "12oz", "2147483647", "2147483648", "-2147483648", "", None, "０7", "x"]
    assert _one(spark, strict_int(F.col("v")), vals) == [
        7, 7, -7, None, None, None, None, 2147483647, None, -2147483648, None, None, None, None,
    ]


def test_any_script_int(spark):
    vals = ["２０２１", "+2021", "21", "١٢", " 3", "3 ", "abc", "0003", "-1", "9999999999", None, ""]
    assert _one(spark, any_script_int(F.col("v")), vals) == [2021, 2021, 21, 12, None, None, None, 3, -1, None, None, None]


def test_timestamp_validity(spark):
    vals = [
        "03/05/2021 9:7:3", "02/29/2021 1:1:1", "02/29/2020 1:1:1", "03/05/2021 24:0:0", "03/05/2021 23:60:0",
        "3/05/2021 9:7:3", "03/05/2021 009:7:3", "03/05/2021 9:7:3 ", " 03/05/2021 9:7:3", "13/01/2021 1:1:1",
        "04/31/2021 1:1:1", None, "١٢/05/2021 9:7:3",
    ]
    rows = _one(spark, parse_record_timestamp(F.col("v")), vals)
    valid = [r["valid"] for r in rows]
    shape = [r["shape_ok"] for r in rows]
    assert valid == [True, False, True, False, False, False, False, False, False, False, False, False, False]
    assert shape == [True, True, True, True, True, False, False, False, False, True, True, False, False]
    assert str(rows[0]["day"]) == "2021-03-05" and rows[0]["hour"] == 9

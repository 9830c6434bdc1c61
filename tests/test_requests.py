import datetime as dt

from wastelens.operators.generate import generate_records
from wastelens.plans.report import waste_summary

AT = dt.datetime(2022, 1, 1)

# Prompt answers as typed (made up for the tests).
REQUESTS = [
    (1, AT, "a", "n", None, None, None),
    (2, AT, "a", "NO", "2021", "y", "3"),
    (3, AT, "a", "Yes", "2021", "n", None),
    (4, AT, "a", "y", "2021", "Y", "03"),
    (5, AT, "a", "y", "２０２１", "yes", "１２"),
    (6, AT, "a", " y", "2021", "n", None),
    (7, AT, "a", "y", "21", "n", None),
    (8, AT, "a", "y", "+2021", "y", "13"),
    (9, AT, "a", "y", "abc", "n", None),
    (10, AT, "a", "yep", "2021", "n", None),
    (11, AT, "a", None, None, None, None),
    (12, AT, "a", "y", "2021", "y", "March"),
    (13, AT, "a", "y", "2021", "y", "0"),
    (14, AT, "a", "y", "2021 ", "n", None),
    (15, AT, "a", "y", "99999999999", "n", None),
    (16, AT, "a", "y", "-1", "y", "-1"),
    (17, AT, "a", "y", "+2021", "y", "+4"),
]


def test_broadcast_is_decided_by_rows_and_bytes(spark):
    from wastelens.operators.sizing import broadcast_if_small, row_bytes

    # Made up for the test: two rows, one with a 1,000-character label.
    df = spark.createDataFrame([("x" * 1000, 1), ("ab", None)], "label string, n int")
    assert [r[0] for r in df.select(row_bytes(df)).collect()] == [1000 + 4 + 8, 2 + 4 + 8]

    def broadcasts(out):
        return "broadcast" in out._jdf.queryExecution().analyzed().toString().lower()

    assert broadcasts(broadcast_if_small(df, max_rows=2, max_bytes=1026))
    assert not broadcasts(broadcast_if_small(df, max_rows=2, max_bytes=1025))
    assert not broadcasts(broadcast_if_small(df, max_rows=1, max_bytes=10_000))

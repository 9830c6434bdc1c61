import datetime as dt
import os
from wastelens.plans.record_store import read_record_store
from wastelens.schema import FEED_SCHEMA
from wastelens.streaming import feed_streams, read_silence_alerts, start_silence_alerts


def _land(spark, landing, index, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(os.path.join(landing, f"chunk-{index:03d}"))


def _replay(spark, scratch, start, chunks):
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(chunks):
        _land(spark, landing, i, rows)
        start(os.path.join(landing, "*")).awaitTermination()  # a stop and restart after every chunk


def test_monthly_totals_drop_rows_for_closed_months(spark, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    at = dt.datetime(2021, 6, 1)
    line = "{:02d}/10/2021 1:1:1,Ann,1,Meat,Pre-consumer,Expiration,{}"
    chunks = [
        [("f1", 1, at, line.format(1, 5)), ("f1", 2, at, line.format(2, 7))],
        [("f2", 1, at, line.format(5, 11))],  # May: January now lies more than two months behind
        [("f3", 1, at, line.format(1, 100)), ("f3", 2, at, line.format(4, 3))],  # late January row is dropped
    ]
    _replay(spark, scratch, lambda g: feed_streams.start_monthly_totals(spark, g, out, ckpt, lateness="62 days"), chunks)
    got = {(r["year"], r["month"]): (r["totalQuantity"], r["records"]) for r in feed_streams.read_monthly_stream_totals(spark, out).collect()}
    assert got == {("2021", "01"): (5, 1), ("2021", "02"): (7, 1), ("2021", "04"): (3, 1), ("2021", "05"): (11, 1)}
    assert feed_streams.compact_monthly_stream_totals(spark, out) is not None
    compacted = {(r["year"], r["month"]): (r["totalQuantity"], r["records"]) for r in feed_streams.read_monthly_stream_totals(spark, out).collect()}
    assert compacted == got


def test_a_wrong_year_closes_no_month(spark, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    line = "{}/10/{} 1:1:1,Ann,1,Meat,Pre-consumer,Expiration,1"
    chunks = [[("f0", 1, dt.datetime(2021, 3, 2), line.format("01", 2099))]]
    for month in (3, 4, 5, 6, 7):
        chunks.append([(f"f{month}", 1, dt.datetime(2021, month, 20), line.format(f"{month:02d}", 2021))])
    chunks.append([("late", 1, dt.datetime(2021, 7, 21), line.format("03", 2021))])
    _replay(spark, scratch, lambda g: feed_streams.start_monthly_totals(spark, g, out, ckpt, lateness="62 days"), chunks)
    got = {(r["year"], r["month"]): r["records"] for r in feed_streams.read_monthly_stream_totals(spark, out).collect()}
    assert got == {("2099", "01"): 1, **{("2021", f"{month:02d}"): 1 for month in (3, 4, 5, 6, 7)}}


def test_store_of_a_stream_that_landed_nothing_reads_empty(spark, scratch):
    from wastelens.schema import STORE_SCHEMA

    back = read_record_store(spark, os.path.join(scratch, "never-written"))
    assert back.count() == 0 and back.schema == STORE_SCHEMA


def test_silent_stores_raise_one_alert_for_each_silence(spark, scratch):
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    start, day = dt.datetime(2021, 1, 1, 12), dt.timedelta(days=1)
    # Days on which each store delivers; exactly 30 days are no silence. Paths without a store keep time only.
    arrivals = {"1": [0, 1, 31, 62, 200], "2": [0, 45], "3": [100, 131], "x": [150, 230.5]}
    rows = sorted((start + n * day, f"in/store={store}/{n}.csv") for store, days in arrivals.items() for n in days)
    chunks = [[(name, line, at, "x") for at, name in rows[n : n + 3] for line in (1, 2)] for n in range(0, len(rows), 3)]

    def alerts():
        return sorted((r["store"], (r["lastReceivedAt"] - start) / day, (r["alertAt"] - start) / day) for r in read_silence_alerts(spark, out).collect())

    _replay(spark, scratch, lambda g: start_silence_alerts(spark, g, out, ckpt), chunks)
    want = [(1, 31, 61), (1, 62, 92), (1, 200, 230), (2, 0, 30), (2, 45, 75), (3, 100, 130), (3, 131, 161)]
    assert alerts() == want
    start_silence_alerts(spark, os.path.join(scratch, "landing", "*"), out, ckpt).awaitTermination()
    assert alerts() == want

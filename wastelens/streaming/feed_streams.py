"""Streaming jobs over a landing folder of feed files.

Stores deliver files; each lands in the landing folder as Parquet with the
feed schema (file_name, line_no, received_at, line). The streams read new
files in arrival order, keep their progress and state in a checkpoint folder,
and can be stopped and restarted at any point without losing or repeating a
file:

* `start_feed_ingest` puts every parsed line into the record store, which also takes
  merges and withdrawals and remembers each stream's last micro-batch, so that each
  lands exactly once;
* `start_running_totals` keeps ounces and records by (wasteType,
  foodCategory, lossReason) in checkpointed state and writes, per
  micro-batch, only the keys that batch changed under `batch=<id>` (an
  idempotent write a replayed batch simply repeats); labels include free
  text, so the key count grows with the data and rewriting every key per
  batch would not scale. `read_running_totals` takes each key's newest row;
* `start_monthly_totals` totals ounces by event month with a watermark: a
  month closes once newer months have arrived that are more than `lateness` ahead of
  it, its state is dropped, and rows that arrive for a closed month are
  discarded instead of reopening it. A timestamp later than its file's arrival must be
  wrong, so it closes nothing: such a row counts as of the month it arrived in;
* `start_silence_alerts` keeps each store's last arrival with a timer, and raises an alert
  once the set days have passed, without waiting for the store's next file.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from wastelens.functions.timestamps import parse_record_timestamp
from wastelens.plans.feed import file_store
from wastelens.plans.record_store import merge_streamed_lines
from wastelens.schema import FEED_SCHEMA
from wastelens.sources.feed import parse_feed_lines


def read_feed_stream(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed lines from the Parquet files matching `landing_glob`, oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_glob)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "30 seconds")


def start_feed_ingest(
    spark: SparkSession,
    landing_glob: str,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Put every non-empty line of newly landed files into the record store."""
    lines = read_feed_stream(spark, landing_glob, max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        merge_streamed_lines(spark, batch, store_dir, checkpoint_dir, batch_id)

    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.queryName(f"feed-ingest-{os.path.basename(store_dir.rstrip('/'))}"), available_now, processing_time).start()


def _versioned_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={batch_id:020d}"))

    return write


_RUNNING_KEYS = ("wasteType", "foodCategory", "lossReason")


def start_running_totals(
    spark: SparkSession,
    landing_glob: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running ounces and records by waste type, food category and loss reason.

    Each micro-batch writes the running totals of the keys it changed;
    `read_running_totals` gives the current table.
    """
    lines = read_feed_stream(spark, landing_glob, max_files_per_trigger)
    totals = (
        parse_feed_lines(lines)
        .groupBy(*_RUNNING_KEYS)
        .agg(F.sum("quantity").cast("bigint").alias("totalQuantity"), F.count(F.lit(1)).alias("records"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_versioned_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


def start_monthly_totals(
    spark: SparkSession,
    landing_glob: str,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "62 days",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ounces and records per event month, closing months `lateness` behind the newest.

    Rows whose timestamp names no real date and time carry no event month and
    are left out. Each micro-batch writes the months it changed as
    `batch=<id>`; `read_monthly_stream_totals` merges them, latest first.
    """
    lines = read_feed_stream(spark, landing_glob, max_files_per_trigger)
    t = parse_record_timestamp("timestamp")
    rows = parse_feed_lines(lines, keep=("received_at",)).withColumn("t", t).filter(F.col("t.valid"))
    rows = rows.withColumn("event_month", F.to_timestamp(F.date_trunc("month", F.col("t.day"))))
    rows = rows.withColumn("known_month", F.least("event_month", F.date_trunc("month", "received_at")))
    totals = (
        rows.withWatermark("known_month", lateness)
        .groupBy("known_month", "event_month")
        .agg(F.sum("quantity").cast("bigint").alias("totalQuantity"), F.count(F.lit(1)).alias("records"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_versioned_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


_ALERT_SCHEMA = "store INT, lastReceivedAt TIMESTAMP, alertAt TIMESTAMP"


def _distinct_rows(batches):
    """Each batch without repeated rows: the lines of a file share their store and arrival."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def start_silence_alerts(
    spark: SparkSession,
    landing_glob: str,
    output_dir: str,
    checkpoint_dir: str,
    days: int = 30,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """An alert for each time that a store has delivered nothing for `days` days of 24 hours.

    Time passes with the arrivals of all files, whose order the stream keeps. An alert is
    raised once any file has arrived after its end, to the millisecond. A store that
    delivers again can fall silent again. `read_silence_alerts` gives all alerts.
    """
    silence = dt.timedelta(days=days)

    def follow(key, parts, state):
        if pd.isna(key[0]):
            # Files of no store only tell the time. A filter would keep them from that, as Spark moves it ahead.
            return
        if state.hasTimedOut:
            arrivals, last = [], pd.Timestamp(state.get[0], unit="us")
            silent = [last]
            state.remove()
        else:
            arrivals = set(state.get[:1]) if state.exists else set()
            for part in parts:
                arrivals |= set(part["received_at"].astype("datetime64[us]").astype("int64"))
            arrivals = pd.Series(pd.to_datetime(sorted(arrivals), unit="us"))
            silent = list(arrivals[:-1][(arrivals.diff().shift(-1) > silence)[:-1]])
            last = arrivals.iloc[-1]
            state.update((last.value // 1000 if last.unit == "ns" else last.value,))
            state.setTimeoutTimestamp(int((last + silence).timestamp() * 1000))
        if silent:
            starts = pd.Series(silent).astype("datetime64[us]").dt.tz_localize("UTC")
            yield pd.DataFrame({"store": key[0], "lastReceivedAt": starts, "alertAt": starts + silence})

    lines = read_feed_stream(spark, landing_glob, max_files_per_trigger)
    arrivals = lines.select(file_store(F.col("file_name")).alias("store"), "received_at")
    arrivals = arrivals.mapInArrow(_distinct_rows, arrivals.schema).withWatermark("received_at", "0 seconds")
    timers = GroupStateTimeout.EventTimeTimeout
    alerts = arrivals.groupBy("store").applyInPandasWithState(follow, _ALERT_SCHEMA, "last LONG", "append", timers)
    writer = alerts.writeStream.foreachBatch(_versioned_writer(output_dir)).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def _complete_dirs(spark: SparkSession, output_dir: str, prefix: str) -> list[tuple[str, str]]:
    """(id, folder) of the folders `<prefix><id>[-attempt]` under `output_dir` whose write
    completed (a `_SUCCESS` marker), by id."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(output_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((name[len(prefix) :].split("-")[0], status.getPath().toString()))
    return sorted(out)


def _batch_updates(spark: SparkSession, output_dir: str, schema: str, upto: str | None = None) -> DataFrame:
    """Rows written per micro-batch, with the batch id as text: the newest complete
    snapshot (as of its batch) and every complete batch after it, up to `upto`."""
    snapshots = _complete_dirs(spark, output_dir, "snapshot=")
    if upto is not None:
        snapshots = [(i, d) for i, d in snapshots if i <= upto]
    since, parts = None, []
    if snapshots:
        since, folder = snapshots[-1]
        parts.append(spark.read.schema(schema).parquet(folder).withColumn("batch", F.lit(since)))
    batches = [
        d
        for i, d in _complete_dirs(spark, output_dir, "batch=")
        if (since is None or i > since) and (upto is None or i <= upto)
    ]
    if batches:
        parts.append(
            spark.read.schema(schema)
            .parquet(*batches)
            .withColumn("batch", F.regexp_extract(F.input_file_name(), r"batch=([0-9]+)", 1))
        )
    if not parts:
        return spark.createDataFrame([], schema + ", batch STRING")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _newest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's values from the newest batch that wrote it (zero-padded ids sort as text)."""
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _compact(spark: SparkSession, output_dir: str, schema: str, keys: list[str], values: list[str]) -> str | None:
    """Write each key's newest row over all complete batches as `snapshot=<last batch id>`.

    Readers then read that snapshot and only the batches after it, so reading
    no longer grows with the stream's age. Each attempt writes a fresh folder
    and counts once complete, so it may run while the stream keeps writing
    and may be rerun after a failure. Returns the snapshot folder, or None
    when no batch has completed.
    """
    batches = _complete_dirs(spark, output_dir, "batch=")
    if not batches:
        return None
    upto = batches[-1][0]
    done = [d for i, d in _complete_dirs(spark, output_dir, "snapshot=") if i == upto]
    if done:
        return done[-1]
    target = os.path.join(output_dir, f"snapshot={upto}-{uuid.uuid4().hex}")
    _newest_per_key(_batch_updates(spark, output_dir, schema, upto), keys, values).write.parquet(target)
    return [d for i, d in _complete_dirs(spark, output_dir, "snapshot=") if i == upto][-1]


_RUNNING_TOTALS_SCHEMA = "wasteType STRING, foodCategory STRING, lossReason STRING, totalQuantity BIGINT, records BIGINT"
_MONTHLY_KEYS = ["known_month", "event_month"]
_MONTHLY_STREAM_SCHEMA = "known_month TIMESTAMP, event_month TIMESTAMP, totalQuantity BIGINT, records BIGINT"
_STREAM_VALUES = ["totalQuantity", "records"]


def read_running_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current running totals: wasteType, foodCategory, lossReason, totalQuantity, records."""
    updates = _batch_updates(spark, output_dir, _RUNNING_TOTALS_SCHEMA)
    return _newest_per_key(updates, list(_RUNNING_KEYS), _STREAM_VALUES)


def compact_running_totals(spark: SparkSession, output_dir: str) -> str | None:
    """Snapshot the running totals so later reads skip the batches it covers."""
    return _compact(spark, output_dir, _RUNNING_TOTALS_SCHEMA, list(_RUNNING_KEYS), _STREAM_VALUES)


def read_monthly_stream_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every event month's latest totals: year, month, totalQuantity, records."""
    updates = _batch_updates(spark, output_dir, _MONTHLY_STREAM_SCHEMA)
    latest = _newest_per_key(updates, _MONTHLY_KEYS, _STREAM_VALUES)
    latest = latest.groupBy("event_month").agg(*[F.sum(value).alias(value) for value in _STREAM_VALUES])
    return latest.select(
        F.date_format("event_month", "yyyy").alias("year"),
        F.date_format("event_month", "MM").alias("month"),
        "totalQuantity",
        "records",
    )


def compact_monthly_stream_totals(spark: SparkSession, output_dir: str) -> str | None:
    """Snapshot the monthly stream totals so later reads skip the batches it covers."""
    return _compact(spark, output_dir, _MONTHLY_STREAM_SCHEMA, _MONTHLY_KEYS, _STREAM_VALUES)


def read_silence_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts so far: store, lastReceivedAt, alertAt."""
    return _batch_updates(spark, output_dir, _ALERT_SCHEMA).drop("batch")

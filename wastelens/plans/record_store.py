"""The record store: one table of all delivered records for merges, streams, withdrawals and reports.

Data files are Parquet, partitioned by year, then month text, with one row per (file_name,
line_no) of a non-empty line. A manifest names the current ones. Every change first writes
new data files, then a new manifest, which takes effect in one step, by a rename. So readers always see
a whole version, and a change that fails leaves the store as it was and can be run
again. Only data files with rows that leave are written anew; no row that left stays in
a current one.

The library deletes no files. `unused_data_files` lists those that no longer belong to the
store, for the operator to remove; the small manifests must stay. Changes to one store
must not run at the same time.

A store without a manifest, such as a folder that Spark jobs have written by year and month, is taken over
by the first change as it is.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.operators.sizing import broadcast_if_small
from wastelens.schema import STORE_SCHEMA
from wastelens.sinks.files import clustered_by_partition, path_exists
from wastelens.sources.feed import parse_feed_lines

# Inside the store; Spark's readers skip folders whose name starts with "_".
_MANIFESTS = "_manifest"
TARGET_BYTES = 128 * 1024 * 1024
# Lines of one delivered file that compaction keeps in one data file.
_LINES_TOGETHER = 65_536


class Entry(NamedTuple):
    """A line of the manifest: a data file, or the last batch of a stream that the store holds."""

    path: str | None
    size: int | None
    # The target size of the compaction that wrote the file.
    target: int | None = None
    stream: str | None = None
    batch: int | None = None


_MANIFEST_SCHEMA = "path string, size long, target long, stream string, batch long"


def _hadoop_path(spark: SparkSession, path: str):
    """The file system of `path`, and the path in full."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(found)


class _Store:
    """One version of a store. Its entries are held in the driver, as Spark itself holds the files of a table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.fs, root = _hadoop_path(spark, location)
        self.root = root.toString()
        self.version = self._newest_version()
        if self.version:
            rows = spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest(self.version)).collect()
            self.entries = [Entry(*row) for row in rows]
        else:
            self.entries = self._data_files(location, recursiveFileLookup=True) if path_exists(spark, location) else []

    def _manifest(self, version: int) -> str:
        return os.path.join(self.location, _MANIFESTS, f"v={version}")

    def _newest_version(self) -> int:
        """The number of the newest manifest, 0 without one. Numbers have no gaps, so few need a look."""
        low, high = 0, 1
        while path_exists(self.spark, self._manifest(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if path_exists(self.spark, self._manifest(middle)) else (low, middle)
        return low

    def _data_files(self, location: str, target: int | None = None, **options) -> list[Entry]:
        files = self.spark.read.format("binaryFile").options(pathGlobFilter="*.parquet", **options).load(location)
        return [Entry(path[len(self.root) + 1 :], size, target) for path, size in files.select("path", "length").collect()]

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """The rows of some data files, by default of all current ones."""
        if paths is None:
            paths = [entry.path for entry in self.entries if entry.path]
        if not paths:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        reader = self.spark.read.schema(STORE_SCHEMA).option("basePath", self.location)
        return reader.parquet(*[f"{self.root}/{path}" for path in paths])

    def files_holding(self, names: DataFrame) -> list[str]:
        """The data files with rows of the delivered files in `names`.

        Rows are sorted by file name, in a compacted file range by range, so Parquet's statistics rule out
        most pages when few files are asked for.
        """
        current = [entry.path for entry in self.entries if entry.path]
        first, last = names.agg(F.min("file_name"), F.max("file_name")).first()
        if not current or first is None:
            return []
        rows = self.read(current).where(F.col("file_name").between(first, last))
        held = rows.select("file_name", F.col("_metadata.file_path").alias("path")).distinct()
        found = held.join(names, "file_name", "left_semi").select("path").distinct().collect()
        return [unquote(path)[len(self.root) + 1 :] for (path,) in found]

    def write(self, rows: DataFrame, target: int | None = None) -> list[Entry]:
        """Add data files, which don't count yet. Rows must be clustered by year and month."""
        return self.write_in_order(rows.sortWithinPartitions("year", "month", "file_name", "line_no"), target)

    def write_in_order(self, rows: DataFrame, target: int | None = None) -> list[Entry]:
        """Add data files as `write` does, with the rows in the order in which they come."""
        name = uuid.uuid4().hex
        writer = rows.select(*STORE_SCHEMA.names).write.mode("append").option("mapreduce.output.basename", name)
        writer.partitionBy("year", "month").parquet(self.location)
        written = f"{self.root}/year=*/month=*/{name}-*"
        if not self.fs.globStatus(_hadoop_path(self.spark, written)[1]):
            return []
        return self._data_files(written, target)

    def replace(self, removed: list[str], added: list[Entry]) -> None:
        """Make a new version without the removed data files and with the added entries."""
        gone, streams = set(removed), {entry.stream for entry in added} - {None}
        entries = [e for e in self.entries if (e.path is None or e.path not in gone) and (e.stream not in streams or e.path)]
        attempt = os.path.join(self.location, _MANIFESTS, f"attempt-{uuid.uuid4().hex}")
        self.spark.createDataFrame(entries + added, _MANIFEST_SCHEMA).coalesce(1).write.parquet(attempt)
        _publish(self.spark, attempt, self._manifest(self.version + 1))


def _publish(spark: SparkSession, attempt: str, manifest: str) -> None:
    """Rename a finished manifest into place; fails if another change has taken that number."""
    jvm = spark.sparkContext._jvm
    _, source = _hadoop_path(spark, attempt)
    _, target = _hadoop_path(spark, manifest)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files.rename(source, target, options)


def _parsed(lines: DataFrame) -> DataFrame:
    """The records of all lines that aren't empty, one for each file name and line number.

    Repeated lines are found by sorting. Spark would first sort all lines that a task reads; a
    shuffle before that deals them out, so that each task sorts a small part, still unparsed.
    """
    key = ["file_name", "line_no"]
    lines = lines.where(F.col("line") != "").select(*key, "line").repartition(*key)
    return parse_feed_lines(lines.dropDuplicates(key), with_period=True)


def _change(store: _Store, replaced: DataFrame, rows: DataFrame | None, stream: Entry | None = None) -> None:
    """Take out the rows whose file (and line, if given) is in `replaced`, and put in `rows`."""
    replaced = broadcast_if_small(replaced.distinct())
    touched = store.files_holding(replaced)
    if rows is None and not touched:
        return
    staying = store.read(touched).join(replaced, replaced.columns, "left_anti")
    rows = staying if rows is None else rows.select(*STORE_SCHEMA.names).unionByName(staying)
    written = store.write(clustered_by_partition(rows, ["year", "month"]))
    store.replace(touched, written + ([stream] if stream else []))


def merge_into_record_store(spark: SparkSession, feed_batch: DataFrame, store_dir: str) -> None:
    """Put a batch of whole delivered files into the record store.

    A file loaded again replaces its earlier rows, also where it now has other periods or
    only empty lines; merging the same batch again changes no row.
    """
    _change(_Store(spark, store_dir), feed_batch.select("file_name"), _parsed(feed_batch))


def merge_streamed_lines(spark: SparkSession, lines: DataFrame, store_dir: str, stream: str, batch: int) -> None:
    """Put a stream's next batch of lines into the record store.

    A batch may hold any part of a file, so lines replace only those of the same file and
    number. The store knows the last batch of each stream: one that comes again, after a
    restart, is skipped.
    """
    store = _Store(spark, store_dir)
    if any(entry.stream == stream and entry.batch >= batch for entry in store.entries):
        return
    _change(store, lines.select("file_name", "line_no"), _parsed(lines), Entry(None, None, None, stream, batch))


def withdraw_from_record_store(spark: SparkSession, files: DataFrame, store_dir: str) -> None:
    """Take all rows of the files named in `files` (file_name) out of the record store.

    Withdrawing again changes nothing; a file that is merged later counts again.
    """
    _change(_Store(spark, store_dir), files.select("file_name"), None)


def read_record_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The record store's current rows with its explicit schema (period text stays text).

    Filters on year and month prune partitions. A store that nothing was written to is empty.
    """
    return _Store(spark, store_dir).read()


def _period(path: str) -> tuple[str | None, ...]:
    """Year and month text of a data file's folders."""
    values = [unquote(folder.split("=", 1)[1]) for folder in path.split("/")[:2]]
    return tuple(None if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values)


def compact_record_store(spark: SparkSession, store_dir: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge the small data files of each month into as few files of about `target_bytes` as hold them.

    Files of that size or more stay as they are, and so do months without a new small file
    since they were last compacted for the same size. Rows don't change.
    """
    if target_bytes <= 0:
        raise ValueError("target_bytes must be positive")
    store = _Store(spark, store_dir)
    months: dict[tuple, list[Entry]] = {}
    for entry in store.entries:
        if entry.path and entry.size < target_bytes:
            months.setdefault(_period(entry.path), []).append(entry)
    merged, outputs, first = [], [], 0
    for (year, month), small in months.items():
        count = -(-sum(entry.size for entry in small) // target_bytes)
        if count < len(small) and any(entry.target != target_bytes for entry in small):
            merged += [entry.path for entry in small]
            outputs.append((year, month, first, count))
            first += count
    if not merged:
        return
    periods = spark.createDataFrame(outputs, "of_year string, of_month string, first int, count int")
    rows = store.read(merged)
    same = rows["year"].eqNullSafe(periods["of_year"]) & rows["month"].eqNullSafe(periods["of_month"])
    part = F.xxhash64("file_name", F.floor(F.col("line_no") / _LINES_TOGETHER))
    number = F.col("first") + F.pmod(part, F.col("count")).cast("int")
    # There is one row for each month, so the periods always fit.
    rows = rows.join(F.broadcast(periods), same).withColumn("number", number)
    # One task writes each file, which has too many rows to sort at once. Many tasks sort small
    # ranges of file names, and the file gets these one after the other.
    order = ["number", "file_name", "line_no"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).repartitionById(first, "number")
    with _one_month_a_task(spark):
        written = store.write_in_order(rows, target_bytes)
    store.replace(merged, written)


@contextmanager
def _one_month_a_task(spark: SparkSession) -> Iterator[None]:
    """Spark sorts rows by month before it writes them, unless a task may keep files open: here one is enough."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def unused_data_files(spark: SparkSession, store_dir: str) -> list[str]:
    """Data files that earlier versions or failed changes left behind, by their path within the store.

    Once no reader of an earlier version is at work, they can be deleted.
    """
    store = _Store(spark, store_dir)
    current = {entry.path for entry in store.entries}
    present = store._data_files(store_dir, recursiveFileLookup=True) if path_exists(spark, store_dir) else []
    return sorted(entry.path for entry in present if entry.path not in current)

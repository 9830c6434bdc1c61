"""Delivered waste CSV files: headerless, seven fields, malformed lines kept.

Every line is parsed by itself with a fixed schema (never inferred) in permissive mode, so a
short line is padded with nulls, fields past the seventh are dropped, a header
line is data, and no line makes the read fail. The integer fields are read as
text and converted strictly (see functions.numbers.strict_int).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wastelens.functions.numbers import strict_int
from wastelens.schema import RECORD_COLUMNS, RECORD_TEXT_SCHEMA

RECORD_TEXT_DDL = ", ".join(f"{name} STRING" for name in RECORD_COLUMNS)

# Reader options shared by file reads and by parsing single feed lines.
CSV_READ_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "sep": ",",
    "quote": '"',
    # A quote within quotes is doubled; a backslash is a character like any other.
    "escape": '"',
    "encoding": "UTF-8",
}


def typed_records(text_records: DataFrame, *keep: str) -> DataFrame:
    """Convert the seven text fields to the record schema, keeping extra columns `keep` first."""
    return text_records.select(
        *keep,
        "timestamp",
        "recordedBy",
        strict_int("storeId").alias("storeId"),
        "foodCategory",
        "wasteType",
        "lossReason",
        strict_int("quantity").alias("quantity"),
    )


def read_waste_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every delivered CSV file under `path` headerless into the seven-column record schema.

    Each line that isn't empty gives one row, as in `sources.feed`.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(F.col("value") != "")
    return typed_records(lines.select(record_text_struct(F.col("value")).alias("r")).select("r.*"))


def read_csv_output(spark: SparkSession, path: str) -> DataFrame:
    """Read back what the library's CSV sinks wrote, whose quoted fields may hold line breaks.

    Files are read in blocks, so that many tasks share a large one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    lines = lines.withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    if not lines.where(F.col("quotes") % 2 == 1).isEmpty():
        lines = _joined_lines(lines)
    return typed_records(lines.select(record_text_struct(F.col("value")).alias("r")).select("r.*"))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """One row per record, its lines joined. A record starts where an even number of quotes stands before."""
    lines = _with_earlier_sum(lines.withColumn("line", F.monotonically_increasing_id()), "quotes")
    lines = lines.withColumn("starts", (F.col("earlier_quotes") % 2 == 0).cast("long"))
    lines = _with_earlier_sum(lines, "starts")
    in_order = F.array_sort(F.collect_list(F.struct("file_block_start", "line", "value")))
    records = lines.groupBy("file_path", F.col("earlier_starts") + F.col("starts")).agg(in_order.alias("lines"))
    return records.select(F.array_join("lines.value", "\n").alias("value"))


def _with_earlier_sum(lines: DataFrame, column: str) -> DataFrame:
    """Append `earlier_<column>`, the sum over all earlier lines of the file: of earlier blocks, then within the block."""
    block = ["file_path", "file_block_start"]
    in_file, in_block = Window.partitionBy("file_path").orderBy(block[1]), Window.partitionBy(*block).orderBy("line")

    def earlier(name: str, window) -> F.Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row for each block that a task reads.
    blocks = lines.groupBy(*block).agg(F.sum(column).alias("all"))
    blocks = blocks.select(*block, earlier("all", in_file).alias("before_block"))
    lines = lines.join(F.broadcast(blocks), block)
    return lines.withColumn(f"earlier_{column}", F.col("before_block") + earlier(column, in_block)).drop("before_block")


def record_text_struct(line) -> F.Column:
    """Struct of the seven text fields of one CSV line, parsed like a file read."""
    return F.from_csv(line, F.lit(RECORD_TEXT_DDL), CSV_READ_OPTIONS)

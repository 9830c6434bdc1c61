"""From raw documents to packed training sequences, stage by stage.

Every stage gets all documents that the one before it kept and returns documents with
the same columns; the last returns the pieces of its sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.llm import decontamination, line_dedup, packing, quality_rules, simhash
from wastelens.session import new_output_dir
from wastelens.sources.tables import read_table


def _with_text(rows: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The documents in `doc` with the text of column `text`, and n_chars to match."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that aren't text, and documents that fail the rules or lose too much."""
    return _with_text(quality_rules.clean_lines(docs).where("kept"), docs.columns, "cleaned")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; documents stay, some with an empty text."""
    return _with_text(line_dedup.LineIndex.build(docs, min_documents=10).clean(docs), docs.columns, "kept")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id.

    The text's hash tells apart rows without an id or with the same one.
    """
    key = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), F.col("text"))
    found = simhash.near_duplicates(rows, shingle=4, distance=4, id_column="key")
    first = found.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), F.col("text"))
    index = new_output_dir(spark, "word-places")
    decontamination.write_index(rows, index, id_column="key")
    found = decontamination.find_items(spark, index, read_table(spark, sf_dir, "benchmark"), id_column="key")
    return rows.join(found.where(decontamination.contaminated()), "key", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of up to 4,096, related documents together."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` of a data folder, each written before the next reads it."""
    root = new_output_dir(spark, "corpus")

    def step(docs: DataFrame, stage) -> DataFrame:
        name, function = stage
        path = f"{root}/{name.replace(' ', '-')}"
        function(spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(step, STAGES, read_table(spark, sf_dir, "documents"))

"""The corpus jobs over the tables of a data folder.

Each takes the session and the folder that holds `documents` (doc_id, text, ...) and,
where needed, `benchmark` (item_id, text), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding, label), and returns one row per document or vector, or per
piece of a document where it says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.llm import (
    content_sort,
    decontamination,
    language_model,
    line_dedup,
    packing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    token_files,
    toxicity,
    vector_codes,
)
from wastelens.operators.sizing import broadcast_if_small
from wastelens.session import new_output_dir
from wastelens.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's shard of at most 64 MiB of text."""
    shards = sharding.assign_shards(read_table(spark, sf_dir, "documents"))
    return shards.select("doc.doc_id", "shard", "n_bytes")


def drop_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    docs = read_table(spark, sf_dir, "documents")
    cleaned = line_dedup.LineIndex.build(docs, min_documents=10).clean(docs)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", _sha256(F.col("kept")).alias("kept_sha256"))


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 4,096 tokens."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"))
    crc = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and whether that contaminates it."""
    index = new_output_dir(spark, "word-places")
    decontamination.write_index(read_table(spark, sf_dir, "documents"), index)
    found = decontamination.find_items(spark, index, read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts of plain identifiers, and all places found."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    plain = F.filter("spans", lambda span: ~span["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform(plain, lambda span: span["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select("doc_id", *counts, _sha256(listed(plain)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def grade_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of toxic language: 0 none, 1 toxic, 2 toxic in a text of poor quality."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    grade = F.when(F.col("toxic") == 0, 0).otherwise(F.col("toxic") + (F.col("quality") == 0).cast("int"))
    model = toxicity.train(docs, labels.select("doc_id", grade.alias("grade")), "grade")
    return toxicity.predict(docs, model)


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document's text, and whether it passes the line rules."""
    rows = quality_rules.clean_lines(read_table(spark, sf_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select("doc.doc_id", *measures)


def round_trip_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed files, and describe what these files hold."""
    path = new_output_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path)
    size = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return token_files.read_token_files(spark, path).select("doc_id", "start", size, F.crc32("token_ids").alias("ids_crc32"))


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4, distance=4)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", fingerprint, "component_id")


def is_held_out(id_column: str = "doc_id") -> Column:
    """One document in seven, chosen by the checksum of its id; never one without an id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document by word counts alone and by the language model.

    One document in seven is kept out of training.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = language_model.train(docs.where(~is_held_out()))
    tokens, distinct = model.vocabulary.tokens, model.vocabulary.distinct
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )


def find_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for each one, where texts are equal but for their white space."""
    return content_sort.find_copies(read_table(spark, sf_dir, "documents"))


def code_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's code of four codebook entries, its error, and the error of all vectors of its label."""
    vectors = read_table(spark, sf_dir, "embeddings")
    coder = vector_codes.VectorCoder.train(vectors)
    coded = coder.encode(vectors, carry=("label",)).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    components = ",".join(map(str, coder.codebooks.ravel().tolist()))
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", _sha256(F.lit(components)).alias("codebooks_sha256")
    )

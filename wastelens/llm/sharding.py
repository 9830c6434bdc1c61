"""Splitting a corpus into shards of limited size by extendible hashing.

A shard is named by the leading bits of its documents' hashes. Where a shard is
over the limit, one more bit splits it, and only it. All steps are Spark's own
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.llm.common import content_key

MAX_SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 63
# Further bits that one pass over the documents' hashes looks at.
BITS_PER_PASS = 8
# Directory entries copied to every executor; a larger directory is joined by a shuffle.
MAX_BROADCAST_SLOTS = 1_000_000


def shard_directory(sizes: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> tuple[DataFrame, int]:
    """The shards of documents given as `hash` (63 bits) and `bytes`, and the bits of a directory for them.

    Columns: depth, prefix, n_docs, n_bytes, over. A shard takes the documents whose hash
    begins with the `depth` bits of `prefix`. It is `over` the limit only where several
    documents have the same hash. No documents make no shards.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    directory_bits = min(HASH_BITS, max(1, total // max_bytes).bit_length() - 1)
    depth, passes, left = 0, [], sizes
    while True:
        # The first pass looks a little deeper than shards of even size would lie.
        deepest = min(HASH_BITS, max(depth + BITS_PER_PASS, directory_bits + 2))
        cells = left.groupBy(F.shiftright("hash", HASH_BITS - deepest).alias("cell")).agg(
            F.count("*").alias("n_docs"), F.sum("bytes").alias("n_bytes")
        )
        nodes = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
        nodes = nodes.groupBy("depth", F.expr(f"shiftright(cell, {deepest} - depth)").alias("prefix")).agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")
        )
        over = (F.col("n_bytes") > max_bytes) & (F.col("n_docs") > 1)
        nodes = nodes.withColumn("over", over).checkpoint()
        # A shard is the shallowest node within the limit: the node above it is over it.
        fits = nodes.where(~F.col("over") | (F.col("depth") == HASH_BITS))
        above = nodes.where("over").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"))
        split = fits.withColumn("above", F.shiftright("prefix", 1)).join(above, ["depth", "above"], "left_semi")
        passes += [fits.where("depth = 0")] if depth == 0 else []
        passes.append(split)
        rest = nodes.where(F.col("over") & (F.col("depth") == deepest))
        if deepest == HASH_BITS or rest.isEmpty():
            shards = [x.select("depth", "prefix", "n_docs", "n_bytes", "over") for x in passes]
            return reduce(DataFrame.union, shards), directory_bits
        cell = F.shiftright("hash", HASH_BITS - deepest).alias("prefix")
        left = left.select("hash", "bytes", cell).join(rest, "prefix", "left_semi").select("hash", "bytes")
        depth = deepest


def _split_equal_rows(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Further bits for rows that no hash tells apart: the last bits of their number among their like.

    Rows are numbered within each task first, then on from the tasks before it, so a large
    group stays spread out.
    """
    rows = rows.withColumn("task", F.spark_partition_id())
    rows = rows.withColumn("number", F.row_number().over(Window.partitionBy("hash", "task").orderBy("bytes"))).checkpoint()
    counts = rows.groupBy("hash", "task").agg(F.count("*").alias("n"), F.max("bytes").alias("longest"))
    like = Window.partitionBy("hash")
    rows_each = F.greatest(F.floor(F.lit(max_bytes) / F.max("longest").over(like)), F.lit(1))
    counts = counts.select(
        "hash",
        "task",
        (F.sum("n").over(like.orderBy("task")) - F.col("n")).alias("before"),
        F.length(F.bin(F.ceil(F.sum("n").over(like) / rows_each) - 1)).alias("bits"),
    )
    last_bits = F.expr("right(lpad(bin(before + number), 63, '0'), bits)")
    return rows.join(counts, ["hash", "task"]).select("doc", "bytes", F.concat("shard", last_bits).alias("shard"))


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`doc` (the whole input row), n_bytes (UTF-8 length of its text) and shard.

    `shard` is the shard's bits as text, empty where one shard takes everything. A
    document longer than the limit has a shard of its own. Ids and texts are hashed
    together, so copies under different ids and rows without an id spread out; rows
    that repeat both are split by their number where they are too many for a shard. A
    null text has no bytes.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.shiftrightunsigned(content_key(id_column, text_column), 1).alias("hash"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes"),
    )
    shards, bits = shard_directory(rows.select("hash", "bytes").checkpoint(), max_bytes)
    # The directory: for each value of the first bits, the one shard that takes them, or those below.
    first = F.expr(f"if(depth < {bits}, shiftleft(prefix, {bits} - depth), shiftright(prefix, depth - {bits}))")
    last = F.expr(f"if(depth < {bits}, shiftleft(prefix + 1, {bits} - depth) - 1, shiftright(prefix, depth - {bits}))")
    directory = shards.select(F.explode(F.sequence(first, last)).alias("slot"), F.struct("depth", "prefix", "over").alias("shard"))
    directory = directory.groupBy("slot").agg(F.collect_list("shard").alias("shards")).checkpoint()
    crowded = not directory.where(F.exists("shards", lambda shard: shard["over"])).isEmpty()
    if directory.count() <= MAX_BROADCAST_SLOTS:
        directory = F.broadcast(directory)
    rows = rows.withColumn("slot", F.shiftright("hash", HASH_BITS - bits)).join(directory, "slot")
    found = F.expr(f"filter(shards, x -> shiftright(hash, {HASH_BITS} - x.depth) = x.prefix)[0]")
    rows = rows.select("doc", "hash", "bytes", found.alias("found"))
    name = F.expr("if(found.depth = 0, '', lpad(bin(found.prefix), found.depth, '0'))")
    rows = rows.select("doc", "hash", "bytes", name.alias("shard"), "found.over")
    placed = rows.select("doc", "bytes", "shard")
    if crowded:
        placed = placed.where(~rows["over"]).union(_split_equal_rows(rows.where("over").drop("over"), max_bytes))
    return placed.select("doc", F.col("bytes").alias("n_bytes"), "shard")

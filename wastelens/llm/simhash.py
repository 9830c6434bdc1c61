"""Groups of near copies by SimHash.

A text's fingerprint has 64 bits; texts that share most of their shingles differ in
few of them. Fingerprints are compared once each, however many copies have them.
Candidates meet where they agree in two of several bit ranges, which no pair within
the distance escapes. Among them a pivot table decides: it holds each fingerprint's
distances to fixed reference fingerprints. By the triangle inequality a pair whose
distances to any reference differ by more than the limit can't be near, so only the
others are compared bit by bit.

References alone can't bring pairs together: nearly all fingerprints lie 32 bits or
so from any reference, so the table leaves too many of all pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.llm.common import id_and_text, output_schema, text_blocks
from wastelens.llm.components import connected_components

SEED = 42
PIVOTS = np.array([xxhash.xxh64_intdigest(str(n), SEED) for n in range(16)], np.uint64)
# Candidates that a task compares with each other; larger groups are dealt out in parts.
GROUP = 20_000
# Groups up to this size are compared pair by pair, all at once.
SMALL_GROUP = 32
# A component with more than this part of all linked fingerprints is large. So there are never more large ones.
LARGE_PART = 1000


def _shingle_hashes(text: str, shingle: int) -> np.ndarray:
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    shingles = [joined[a : b - 1] for a, b in zip(ends, ends[size:], strict=False)]
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of `sizes` hashes, the bits set in more than half of them; 0 for no hashes."""
    fingerprints = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return fingerprints
    # Four 16-bit counters fit a number, so a long run is counted in parts below 65,536.
    part = (1 << 16) - 1
    starts = (np.cumsum(sizes) - sizes)[full]
    parts = -(-sizes[full] // part)
    first = np.cumsum(parts) - parts
    at = np.repeat(starts, parts) + part * (np.arange(parts.sum()) - np.repeat(first, parts))
    lanes = np.uint64(0x0001000100010001)
    for bit in range(16):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & lanes, at)
        for lane in range(0, 64, 16):
            counts = np.add.reduceat((sums >> np.uint64(lane) & np.uint64(0xFFFF)).astype(np.int64), first)
            fingerprints[full] |= (2 * counts > sizes[full]).astype(np.uint64) << np.uint64(bit + lane)
    return fingerprints


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, fingerprint (its 64 bits as a signed long) of every whole text.

    Words are parted by ASCII white space and compared without the case of A-Z. A text
    shorter than a shingle is one shingle; a text without words, or a null one, has
    fingerprint 0.
    """

    def compute(batches):
        for block in text_blocks(batches):
            hashes = [_shingle_hashes(text, shingle) for text in block.column("text").to_pylist()]
            found = _majority(np.concatenate(hashes), np.array([len(x) for x in hashes]))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found.view(np.int64))], schema.names)

    schema = output_schema(docs, id_column, "fingerprint long")
    return id_and_text(docs, id_column, text_column).mapInArrow(compute, schema)


def _near(values: np.ndarray, pivots: np.ndarray, a, b, distance: int) -> np.ndarray:
    """Which pairs of positions `a`, `b` are near: pivot distances first, then all bits."""
    near = np.ones(np.broadcast(a, b).shape, bool)
    near &= np.abs(pivots[a] - pivots[b]).max(axis=-1) <= distance
    found = np.flatnonzero(near)
    a, b = (x if np.ndim(x) == 0 else x[found] for x in (a, b))
    near[found] = np.bitwise_count(values[a] ^ values[b]) <= distance
    return near


def links_within_groups(group: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of each group, given sorted by group.

    Not all near pairs are returned where others join the same fingerprints.
    """
    pivots = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    size = np.repeat(sizes, sizes)
    left, right = [], []
    small = np.flatnonzero(size <= SMALL_GROUP)
    for step in range(1, SMALL_GROUP):
        small = small[small + step < len(group)]
        small = small[group[small] == group[small + step]]
        near = small[_near(values, pivots, small, small + step, distance)]
        left.append(near)
        right.append(near + step)
    for start, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        # Each fingerprint reached looks among those not yet reached.
        unseen = np.arange(start, start + n)
        while len(unseen):
            reached, unseen = [unseen[0]], unseen[1:]
            while reached and len(unseen):
                at = reached.pop()
                near = _near(values, pivots, at, unseen, distance)
                found, unseen = unseen[near], unseen[~near]
                left.append(np.full(len(found), at))
                right.append(found)
                reached += found.tolist()
    return values[np.concatenate(left)], values[np.concatenate(right)]


def near_links(values: DataFrame, distance: int = 4) -> DataFrame:
    """a, b: links between distinct `fingerprint`s that differ in at most `distance` bits.

    They join the same fingerprints as all such pairs would. The 64 bits are parted into
    `distance` + 2 ranges, of which near fingerprints share two at least.
    """
    ranges = [64 * n // (distance + 2) for n in range(distance + 3)]
    shared = []
    for number, (x, y) in enumerate(combinations(range(distance + 2), 2)):
        mask = sum(((1 << ranges[n + 1]) - (1 << ranges[n])) for n in (x, y))
        mask = mask - (1 << 64) if mask >> 63 else mask
        shared.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask))))
    rows = values.select("fingerprint", F.explode(F.array(*shared)).alias("key"))
    # A large group is cut into parts, and each two parts are compared in a group of their own.
    large = rows.groupBy("key").count().where(F.col("count") > GROUP)
    large = large.select("key", F.ceil(F.col("count") / GROUP).cast("int").alias("parts"))
    rows = rows.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64(F.lit("part"), "fingerprint"), F.col("parts")).cast("int")
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    group = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.select("fingerprint", F.when(F.col("parts") == 1, F.col("key")).otherwise(group).alias("group"))

    def compare(batches):
        held = None
        for batch in batches:
            held = pa.concat_batches([held, batch]) if held is not None else batch
            group = held.column("group").to_numpy()
            # The last group may go on in the next batch.
            ready = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if ready:
                yield links(held.slice(0, ready))
                held = held.slice(ready)
        if held is not None and held.num_rows:
            yield links(held)

    def links(rows):
        values = rows.column("fingerprint").to_numpy().view(np.uint64)
        found = links_within_groups(rows.column("group").to_numpy(), values, distance)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """id, fingerprint, component_id: the smallest id among all documents it is linked to.

    Documents are linked when their fingerprints differ in at most `distance` bits, and
    so are documents linked to a common one. Null ids are never the smallest; a group
    of them alone has a null component.
    """
    found = fingerprints(docs, shingle, id_column, text_column).checkpoint()
    values = found.groupBy("fingerprint").agg(F.min(id_column).alias("least")).checkpoint()
    roots = connected_components(near_links(values.select("fingerprint"), distance))
    values = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = values.where("root IS NOT NULL")
    groups = linked.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("n")).checkpoint()
    limit = (groups.agg(F.sum("n")).first()[0] or 0) // LARGE_PART
    # The few large components are known to every task, so that none gathers all fingerprints of one.
    large, small = groups.where(F.col("n") > limit), groups.where(F.col("n") <= limit)
    rest = linked.join(F.broadcast(large), "root", "left_anti").join(small, "root")
    linked = linked.join(F.broadcast(large), "root").select("fingerprint", "component_id")
    linked = linked.union(rest.select("fingerprint", "component_id"))
    alone = values.where("root IS NULL").select("fingerprint", F.col("least").alias("component_id"))
    return found.join(linked.union(alone), "fingerprint").select(id_column, "fingerprint", "component_id")

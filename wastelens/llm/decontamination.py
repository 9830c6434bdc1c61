"""Finding benchmark passages in training documents with a positional inverted index.

The index is stored in segments of a few thousand documents each. A segment lists, for
every word, all places where it stands. A phrase is looked up from its rarest word:
the places of each further word, shifted by its distance from the rarest, are
intersected with what is left, so few words leave anything to check. With some slack
the same intersection finds phrases whose words have moved a little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from wastelens.llm.common import id_and_text, plain_words, split_words, text_blocks
from wastelens.llm.tokens import share

WINDOW = 13
# Words may stand this far from their place in a near match.
SLACK = 3
# Empty places between two documents of a segment; more than any phrase can reach over.
GAP = WINDOW + SLACK
# Text bytes of benchmark items that are searched for at once.
ITEM_BYTES = 4 * 1024 * 1024
# Places of rarest words that are followed up at once.
PLACES = 1 << 18


def write_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Index every word of every document and write the segments under `path`, a new folder.

    Words consist of a-z (A-Z count as these), digits and non-ASCII characters. Null and
    empty texts are documents without words.
    """
    texts = id_and_text(docs, id_column, text_column)
    columns = StructType(
        [
            StructField("segment", StructType.fromDDL("x long")["x"].dataType),
            StructField("ids", ArrayType(texts.schema["id"].dataType)),
            *StructType.fromDDL("sizes array<long>, words array<string>, counts array<int>, places binary").fields,
        ]
    )
    arrow_columns = to_arrow_schema(columns)

    def index(batches):
        segment = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches):
            words, codes, sizes = split_words(plain_words(block.column("text")))
            places = np.arange(len(codes)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
            by_word = np.argsort(codes, kind="stable")
            # Differences are small for frequent words, and compress well.
            steps = np.diff(places[by_word], prepend=0).astype(np.int32)
            counts = np.bincount(codes, minlength=len(words)).astype(np.int32)
            row = [segment, block.column("id").to_pylist(), sizes.tolist(), words, counts, steps.tobytes()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays([0, len(value)], pa.array(value)).cast(kind)
                    if isinstance(value, (pa.Array, np.ndarray))
                    else pa.array([value], kind)
                    for value, kind in zip(row, arrow_columns.types, strict=True)
                ],
                schema=arrow_columns,
            )
            segment += 1

    # A segment takes some megabytes, and Spark reads up to 4,096 rows of a row group at once.
    writer = texts.mapInArrow(index, columns).write.option("parquet.block.row.count.limit", 1)
    writer.option("compression", "zstd").parquet(path)


def _phrases(items: list[tuple[str, str]], window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The items' words, and each window as a row of word numbers (-1 after its end) with its item."""
    words, codes, sizes = split_words(plain_words(pa.array([text for _, text in items], pa.string())))
    rows, owner, start = [], [], 0
    for item, size in enumerate(sizes.tolist()):
        own = codes[start : start + size]
        start += size
        if size:
            own = np.pad(own, (0, max(0, window - size)), constant_values=-1)
            rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
            owner += [item] * len(rows[-1])
    return words, np.concatenate(rows) if rows else np.empty((0, window), np.int64), np.array(owner, np.int64)


def _find(words, counts, keys, size, phrases, vocabulary, slack) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first place of each match in a segment.

    keys: word * size + place of all words of the segment, ascending.
    """
    # Arrow's word numbers have 32 bits, too few for the keys computed from them.
    here = pc.fill_null(pc.index_in(vocabulary, value_set=words), -1).to_numpy().astype(np.int64)
    numbers = np.where(phrases >= 0, here[phrases], -1)
    whole = np.flatnonzero(((numbers >= 0) | (phrases < 0)).all(axis=1))
    numbers = numbers[whole]
    # Words of each phrase from the rarest on; what follows a short phrase comes last.
    frequency = np.where(numbers >= 0, counts[numbers], np.iinfo(np.int64).max)
    order = np.argsort(frequency, axis=1, kind="stable")
    first = np.cumsum(counts) - counts
    rarest = numbers[np.arange(len(whole)), order[:, 0]]
    many = counts[rarest]
    found_phrases, found_starts = [], []
    # Phrases of frequent words alone have many places each, so phrases take turns.
    for part in np.split(np.arange(len(whole)), np.flatnonzero(np.diff(np.cumsum(many) // PLACES)) + 1):
        each = many[part]
        phrase = np.repeat(part, each)
        entry = np.arange(each.sum()) + np.repeat(first[rarest[part]] - (np.cumsum(each) - each), each)
        start = keys[entry] % size - order[phrase, 0]
        for step in range(1, phrases.shape[1]):
            at = order[phrase, step]
            word = numbers[phrase, at]
            wanted = word * size + start + at
            found = np.searchsorted(keys, wanted - slack)
            near = keys[np.minimum(found, len(keys) - 1)]
            stay = (word < 0) | (found < len(keys)) & (np.abs(near - wanted) <= slack)
            phrase, start = phrase[stay], start[stay]
        found_phrases.append(whole[phrase])
        found_starts.append(start)
    return np.concatenate(found_phrases), np.concatenate(found_starts)


def _by_document(phrase, start, doc_starts, slack) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The matches of each document that has any."""
    doc = np.searchsorted(doc_starts, start + slack, side="right") - 1
    order = np.argsort(doc, kind="stable")
    found, first = np.unique(doc[order], return_index=True)
    parts = zip(np.split(phrase[order], first[1:]), np.split(start[order], first[1:]), strict=True)
    return dict(zip(found.tolist(), parts, strict=False))


def _item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, fetched one after the other."""
    held, size = [], 0
    rows = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.coalesce(F.col(text_column), F.lit("")))
    for item, text in rows.toLocalIterator():
        held.append((item, text))
        size += len(text)
        if size >= ITEM_BYTES:
            yield held
            held, size = [], 0
    yield held


def find_items(
    spark: SparkSession,
    index_path: str,
    items: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """What of `items` stands in the documents of an index: one row per document.

    id, n_words, n_hit (words within a match), items (ids, as text, of the items with
    exactly matching windows) and near_items (the same for near matches, exact ones
    included). A window is `window` consecutive words of an item; an item of fewer words
    is one window. Items without words match nothing; a null item id counts as empty.
    """
    segments = spark.read.parquet(index_path)
    found = []
    for block in _item_blocks(items, item_column, text_column):
        names = [item for item, _ in block]
        queries = share(spark, (*_phrases(block, window), names))

        def search(batches, queries=queries):
            vocabulary, phrases, owner, names = queries.value
            length = (phrases >= 0).sum(axis=1)
            nothing = (np.empty(0, np.int64), np.empty(0, np.int64))
            for batch in batches:
                for row in range(batch.num_rows):
                    part = batch.slice(row, 1)
                    words, counts = part.column("words").flatten(), part.column("counts").flatten().to_numpy().astype(np.int64)
                    sizes = part.column("sizes").flatten().to_numpy()
                    steps = np.frombuffer(part.column("places")[0].as_buffer(), np.int32)
                    if not len(steps) or not len(phrases):
                        continue
                    size = int(sizes.sum()) + GAP * (len(sizes) + 2)
                    # The first place is GAP, so that no phrase begins before it.
                    places = np.cumsum(steps, dtype=np.int64) + GAP
                    keys = np.repeat(np.arange(len(counts)), counts) * size + places
                    doc_starts = np.cumsum(sizes + GAP) - sizes
                    exact, near = (
                        _by_document(*_find(words, counts, keys, size, phrases, vocabulary, slack), doc_starts, slack)
                        for slack in (0, SLACK)
                    )
                    result = []
                    for doc in sorted(exact.keys() | near.keys()):
                        of, begins = exact.get(doc, nothing)
                        spans = set(zip((begins - doc_starts[doc]).tolist(), length[of].tolist(), strict=True))
                        result.append(
                            {
                                "segment": part.column("segment")[0].as_py(),
                                "doc": doc,
                                "spans": [{"start": a, "end": a + n} for a, n in sorted(spans)],
                                "items": sorted({names[x] for x in owner[of].tolist()}),
                                "near_items": sorted({names[x] for x in owner[near.get(doc, nothing)[0]].tolist()}),
                            }
                        )
                    if result:
                        yield pa.RecordBatch.from_pylist(result, schema=matches)

        schema = StructType.fromDDL(
            "segment long, doc int, spans array<struct<start: int, end: int>>, items array<string>, near_items array<string>"
        )
        matches = to_arrow_schema(schema)
        found.append(segments.select("segment", "sizes", "words", "counts", "places").mapInArrow(search, schema))

    def all_of(column: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)

    hits = reduce(DataFrame.union, found).groupBy("segment", "doc").agg(all_of("spans"), all_of("items"), all_of("near_items"))
    # Words within spans that may overlap, from left to right.
    covered = F.expr(
        "aggregate(spans, struct(0L as n, 0 as upto), (x, s) -> struct("
        "x.n + greatest(0, s.end - greatest(s.start, x.upto)) as n, greatest(x.upto, s.end) as upto), x -> x.n)"
    )
    docs = segments.select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("doc", "x"))
    docs = docs.select("segment", "doc", F.col("x.ids").alias(id_column), F.col("x.sizes").alias("n_words"))
    empty = F.array().cast("array<string>")
    return docs.join(hits, ["segment", "doc"], "left").select(
        id_column,
        "n_words",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", empty).alias("items"),
        F.coalesce("near_items", empty).alias("near_items"),
    )


def contaminated():
    """Whether a document of `find_items` counts as contaminated: a twentieth of its words match."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))

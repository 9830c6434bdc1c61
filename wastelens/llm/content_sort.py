"""Exact duplicates: texts are sorted, so that equal ones stand side by side.

Sampled splitters deal the sorted texts over the tasks. Splitters hold only a text's
first bytes, its digest and the document's id, so they stay small for texts of any
length, and a large group of copies reaches over several tasks. Each task compares
neighbours in full; the parts of a group on both sides of a border meet by their text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wastelens.llm.common import id_and_text, return_free_memory

# White space that isn't already a single space.
UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Bytes of a text that splitters hold.
HEAD_BYTES = 32


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which document stays for each one: of equal texts, the one with the smallest id.

    One row per document: its id, keep_id, group_size, kept and text_sha256. Texts are equal
    if they differ only in the length and kind of white space between words; null counts as
    empty. A document without an id stays only if all in its group have none, and of those that
    share the smallest id one stays. An empty table gives no rows.
    """
    rows = id_and_text(docs, id_column, text_column)
    rows = rows.select("id", F.regexp_replace("text", UNEVEN_SPACE, " ").cast("binary").alias("text"))
    rows = rows.withColumns({"head": F.substring("text", 1, HEAD_BYTES), "digest": F.sha2("text", 256)})
    by_id = F.asc_nulls_last("id")
    rows = rows.repartitionByRange("head", "digest", by_id).sortWithinPartitions("head", "digest", "text", by_id)

    id_type = rows.schema["id"].dataType
    found = "digest string, group_size long, first boolean, run long, border_text binary"
    schema = StructType([StructField("id", id_type), StructField("keep_id", id_type), *StructType.fromDDL(found).fields])
    columns = to_arrow_schema(schema)

    def group(batches):
        """The rows of each run of equal texts once it has ended; until then, only ids and digests are held."""
        run, held, text, border = TaskContext.get().partitionId() << 32, [], None, None

        def ended(border_text):
            rows = pa.Table.from_batches(held).combine_chunks()
            first = rows["first"].to_numpy()
            starts = np.flatnonzero(first)
            sizes = np.diff(starts, append=len(first))
            number = np.repeat(np.arange(len(starts)), sizes)
            borders = pa.concat_arrays([pa.array([border_text], pa.binary()), pa.nulls(len(first) - 1, pa.binary())])
            keep = rows["id"].take(pa.array(starts[number]))
            values = [rows["id"], keep, rows["digest"], sizes[number], first, run + number, borders]
            return len(starts), pa.Table.from_arrays(values, schema=columns).to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("text")
            changes = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
            first = np.concatenate([[text is None or texts[0].as_py() != text], changes])
            part = pa.record_batch({"id": batch.column("id"), "digest": batch.column("digest"), "first": pa.array(first)})
            if first.any():
                last = int(np.flatnonzero(first)[-1])
                held.append(part.slice(0, last))
                if text is None:
                    border = texts[0].as_py()
                if sum(len(rows) for rows in held):
                    count, done = ended(border)
                    yield from done
                    run, border = run + count, None
                held, text = [], texts[last].as_py()
                part = part.slice(last)
            held.append(part)
        if held:
            yield from ended(text)[1]
        return_free_memory()

    grouped = rows.select("id", "text", "digest").mapInArrow(group, schema).checkpoint()
    same_text = Window.partitionBy("border_text")
    across = grouped.where("border_text IS NOT NULL").select(
        "run",
        F.min("run").over(same_text).alias("first_run"),
        F.min_by("keep_id", "run").over(same_text).alias("first_keep"),
        F.sum("group_size").over(same_text).alias("total"),
    )
    # At most two rows for each task that sorted texts.
    rows = grouped.join(F.broadcast(across), "run", "left")
    at_border = F.col("total").isNotNull()
    return rows.select(
        F.col("id").alias(id_column),
        F.when(at_border, F.col("first_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("first") & (F.col("run") == F.coalesce("first_run", "run"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )

"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Text bytes a task works on at once; a longer text makes a block of its own.
BLOCK_BYTES = 4 * 1024 * 1024


def return_free_memory() -> None:
    """Hand memory that this process no longer uses back to the system.

    Spark keeps Python processes for later tasks. Without this, each idle one would
    go on holding as much as its largest block ever took.
    """
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has it; others return memory by themselves.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup Arrow batches into blocks of about `max_bytes` of text.

    After the last block, free memory goes back to the system.
    """
    held, size = [], 0
    for batch in batches:
        start = 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        for i, length in enumerate(lengths.to_pylist()):
            size += length
            if size >= max_bytes:
                held.append(batch.slice(start, i + 1 - start))
                yield pa.concat_batches(held)
                held, size, start = [], 0, i + 1
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)
    return_free_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of `texts`, parted by ASCII white space, in order of appearance,
    the number of each word in them, and how many words each text has."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    # White space at a text's ends leaves an empty word.
    empty = pc.index(words.dictionary, "").as_py()
    real = codes != empty
    return words.dictionary, codes[real], np.bincount(text[real], minlength=len(texts))


# A-Z become a-z, digits and all bytes of other letters stay, the rest becomes a space.
_LETTERS_AND_DIGITS = bytes(
    byte | 0x20 if chr(byte).isupper() and byte < 128 else byte if byte > 127 or chr(byte).isalnum() else 0x20
    for byte in range(256)
)


def plain_words(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and ASCII punctuation and control characters as spaces."""
    cleaned = [text.as_buffer().to_pybytes().translate(_LETTERS_AND_DIGITS) for text in texts]
    return pa.array(cleaned, pa.binary()).cast(pa.string())


def id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the id and the text, named `id` and `text`; a null text becomes empty."""
    return docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def output_schema(docs: DataFrame, id_column: str, fields: str) -> StructType:
    """The id column under its own name and type, then `fields` in DDL form."""
    return StructType([StructField(id_column, docs.schema[id_column].dataType), *StructType.fromDDL(fields).fields])


def content_key(id_column: str, text_column: str) -> Column:
    """A 64-bit key that also tells rows apart whose id is null or repeated.

    Rows that share it have the same id and text (or, very rarely, collide), so
    use it only where such rows get the same result.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))

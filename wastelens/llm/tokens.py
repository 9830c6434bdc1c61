"""Token ids of whole texts from a word-level BPE tokenizer, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words kept between blocks. Further words are encoded again in each block that holds them.
CACHED_WORDS = 400_000

# Latin letters that no normalisation composes or splits, then ASCII punctuation
# other than the apostrophe, which starts contractions.
_LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and c not in (0xAA, 0xB5, 0xBA))
_PUNCTUATION = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "'")
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + n) for n, b in enumerate(others)}


def _parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words as letters in lower case and the punctuation after them, which are encoded apart.

    Words of any other form stay whole, with an empty second part.
    """
    letters = pc.ascii_rtrim(words, _PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    # Both together are as long as the word only if nothing else is in it.
    sizes = pc.add(pc.binary_length(letters), pc.binary_length(punctuation))
    plain = pc.equal(sizes, pc.binary_length(words))
    return pc.if_else(plain, pc.utf8_lower(letters), words), pc.if_else(plain, punctuation, "")


class WordEncoder:
    """Encodes texts word by word, which gives the ids that encoding them whole gives.

    That holds for tokenizers that drop white space and never join two words. The
    constructor raises ValueError for others.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        self.cache: dict[str, bytes] = {}
        self.letters = _byte_letters()
        if self._whole("one\n two") != self._whole("one") + self._whole("two"):
            raise ValueError("the tokenizer must drop white space and encode words independently")

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> bytes:
        """The ids of a part of a word, as `_parts` returns them."""
        if _PLAIN_WORD.fullmatch(part):
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            found = array("I", [token.id for token in self.tokenize(letters)]).tobytes()
        else:
            found = array("I", self._whole(part)).tobytes()
        if len(self.cache) < CACHED_WORDS:
            self.cache[part] = found
        return found

    def _coded(self, parts: pa.Array) -> pa.Array:
        """The ids of each part; each distinct one is looked up once."""
        parts = parts.dictionary_encode()
        # Through numpy, as Arrow's own conversion to Python strings takes ten times as long.
        distinct = parts.dictionary.to_numpy(zero_copy_only=False)
        coded = [
            self._part(part) if found is None else found
            for part, found in zip(distinct, map(self.cache.get, distinct), strict=True)
        ]
        return pa.array(coded, pa.large_binary()).take(parts.indices)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts`, `end_id` after each text, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        coded = pc.binary_join_element_wise(*map(self._coded, _parts(words.dictionary)), pa.scalar(b"", pa.large_binary()))
        coded = pa.concat_arrays([coded, pa.array([array("I", [end_id]).tobytes()], pa.large_binary())])
        # The end id is one more "word", placed after the last word of each text.
        word_ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        _, offsets, ids = coded.take(pa.array(np.insert(words.indices.to_numpy(), word_ends, len(coded) - 1))).buffers()
        ends = np.frombuffer(offsets, np.int64)[1:][word_ends + np.arange(len(word_ends))] // 4
        return np.frombuffer(ids, np.uint32, ends[-1] if len(ends) else 0), np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python process, so that its words stay known between tasks."""
    return WordEncoder(definition)


def tokenizer_definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of the tokenizer at `path`, by default `name` in $TOKENIZER_DIR.

    It is read where the job starts and travels to the tasks, so other machines
    need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def share(spark: SparkSession, value):
    """Send a value of bounded size to every executor once."""
    return spark.sparkContext.broadcast(value)

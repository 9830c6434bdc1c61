"""Small document tables for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for the tests, like all texts here.
ODD_TEXTS = [
    None,
    "",
    " \t\n\n ",
    "one",
    "One two\nthree",
    "word " * 3000,
    "ÉCOLE École école\n\x0bTAB\tand\x1cseparator\x85here",
    "a\n" * 50,
    "日本語のテキスト です。 <|endoftext|> It's <b>bold</b>",
]


def texts(count: int, seed: int = 1) -> list[str]:
    """Invented prose of random words in a few lines, of different lengths."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeiourstln", k=draw.randint(2, 9))) for _ in range(400)]
    made = []
    for _ in range(count):
        lines = [" ".join(draw.choices(words, k=draw.randint(3, 30))) + "." for _ in range(draw.randint(1, 12))]
        made.append("\n".join(lines))
    return made


def documents(spark, made: list, first_id: int = 0):
    """A table like `documents` with one row for each text."""
    rows = [(first_id + n, text, "en", f"src{n % 3}", None if text is None else len(text)) for n, text in enumerate(made)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Texts of all odd kinds, with null and repeated ids, repeated rows and clashing names."""
    docs = documents(spark, ODD_TEXTS + texts(20))
    repeated = docs.union(docs.limit(12)).union(spark.createDataFrame([(None, "no id here", None, None, None)] * 2, SCHEMA))
    return repeated.selectExpr("*", "1 as id", "2 as doc", "3 as words", "4 as `start`", "5 as kept", "6 as hash")

"""Cleaning line by line, then rejecting documents that lost too much.

Each line with a word is tested for the marks of a web page's frame: navigation
bars, boilerplate notices, shouting and symbol noise. Failing lines go. What share of
the text went decides on the document, together with its length, its repeated
passages and how much of it is symbols. All steps are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, also the characters that part words.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A document stays if at least this share of its characters in words is on lines that pass.
MIN_KEPT_PERCENT = 50

# Strewn signs and shouting. Three of them, one in every 20 characters at least, make a line noise.
NOISE = "[#*$%&|<>!?]{3,}"
# Bars such as "Home | About | Contact" and "Shop > Shoes > Boots": two separators or more, with little between them.
NAVIGATION = r"^[^|<>»›•]{0,30}([|<>»›•][^|<>»›•]{0,30}){2,}$"
# A longer line is a paragraph, however it begins.
MAX_NOTICE_CHARS = 150

# Notices that stand on lines of their own, in lower case. Only signs and white space may
# stand before them, no letters of any script.
BOILERPLATE = (
    r"^[^\p{L}\p{M}\p{N}]*(all rights reserved|copyright\b|©|terms of (use|service)|privacy policy|cookie policy"
    r"|we use cookies|this (web)?site uses cookies|accept (all )?cookies|subscribe to our newsletter"
    r"|sign up for our newsletter|share this (page|article)|follow us on|click here to|skip to (main )?content"
    r"|please enable javascript|javascript is disabled|page \d+ of \d+|read more|back to top)"
)


def _words(text: Column) -> Column:
    """The words of a text; none for white space alone."""
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")


def _line_passes(line: Column) -> Column:
    """Whether a line reads as text. Lines without a word pass: they part paragraphs.

    All limits count characters, so they hold for scripts without spaces, too.
    """
    signs = F.regexp_count(line, F.lit(NOISE))
    noise = (signs >= 3) & (20 * signs > F.length(line))
    notice = (F.length(line) <= MAX_NOTICE_CHARS) & F.lower(line).rlike(BOILERPLATE)
    return ~(noise | line.rlike(NAVIGATION) | notice)


def _paired(hashes: str, step: int) -> Column:
    """One hash for each two that stand `step` apart."""
    pairs = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, pairs), F.slice(hashes, 1 + step, pairs), lambda a, b: F.xxhash64(a, b))


def clean_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`doc` (the whole input row), its measures, `cleaned` text and the verdict `kept`.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that repeat an earlier line), n_repeat_words (words in 8-word windows that
    occur more than once). `base_failed` documents have too few words or repeat too
    much; others are kept unless more than half of their text stood on lines that fail.
    A null or empty text has no words and so fails. Every row is judged by itself,
    so repeated rows and null ids change nothing.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.select("doc", "text", _words(F.col("text")).alias("words"), F.split("text", "\n", -1).alias("lines"))
    rows = rows.withColumn("w1", F.transform("words", lambda word: F.xxhash64(word)))
    # Hashes of 2, 4 and 8 words, each of two of the step before.
    rows = rows.withColumn("w2", _paired("w1", 1))
    rows = rows.withColumn("w4", _paired("w2", 2))
    rows = rows.withColumn("w8", _paired("w4", 4))
    repeats = F.size(F.array_distinct("w8")) < F.size("w8")
    by_window = F.sort_array(F.transform("w8", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))
    rows = rows.withColumn("by_window", F.when(repeats, by_window))

    def repeated(x: Column, at: Column) -> Column:
        beside = [F.get(F.col("by_window"), at + step)["hash"] for step in (-1, 1)]
        return x["hash"].eqNullSafe(beside[0]) | x["hash"].eqNullSafe(beside[1])

    found = F.transform(F.filter("by_window", repeated), lambda x: x["at"])
    rows = rows.withColumn("starts", F.sort_array(found))
    steps = F.zip_with(F.slice("starts", 2, F.size("starts")), "starts", lambda after, at: F.least(after - at, F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + F.coalesce(step, F.lit(WINDOW)))

    with_words = F.filter("lines", lambda line: line.rlike(f"[^{SPACE}]"))
    passing = F.filter("lines", _line_passes)
    rows = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(with_words) - F.size(F.array_distinct(with_words))).cast("long").alias("n_dup_lines"),
        F.when(F.col("starts").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"),
        F.array_join(passing, "\n").alias("cleaned"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    rows = rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    left = F.length(F.regexp_replace("cleaned", f"[{SPACE}]+", ""))
    rows = rows.withColumn("kept", ~F.col("base_failed") & (100 * left >= MIN_KEPT_PERCENT * F.col("word_chars")))
    # As generated columns, so that a filter on them doesn't compute all of this again.
    return rows.select("doc", F.inline(F.array(F.struct(*rows.columns[1:]))))

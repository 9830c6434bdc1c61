import glob
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, texts
from wastelens.llm import decontamination
from wastelens.llm.decontamination import contaminated, find_items, write_index


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def matches(text, items, size=13):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        windows = [own[n : n + size] for n in range(max(1, len(own) - size + 1))] if own else []
        for window in windows:
            for start in range(len(words) - len(window) + 1):
                if words[start : start + len(window)] == window:
                    hit |= set(range(start, start + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def search(spark, scratch, docs, items):
    write_index(docs, f"{scratch}/index")
    frame = spark.createDataFrame(items, "item_id long, text string")
    return find_items(spark, f"{scratch}/index", frame)


def test_matches_are_those_of_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 600)
    draw = random.Random(8)
    passages = [" ".join(words_of(text)[:40]) for text in texts(12, 7)]
    made = []
    for number, text in enumerate(texts(40, 6)):
        passage = passages[number % 12].split()
        cut = draw.randint(5, len(passage)) if len(passage) > 5 else len(passage)
        made.append(f"{text} {'; '.join(passage[:cut]).upper()}, {text[:40]} {' '.join(passage)}")
    items = [(n, text) for n, text in enumerate(passages)]
    items += [(50, "one"), (51, None), (52, " ... "), (53, "ÉCOLE école"), (54, "word " * 20), (3, "a second text of item three")]
    docs = odd_documents(spark).unionByName(documents(spark, made, 100), allowMissingColumns=True)
    found = search(spark, scratch, docs, items).select("doc_id", "n_words", "n_hit", "items").collect()
    named = [(str(item), text) for item, text in items]
    want = [(row.doc_id or -1, *matches(row.text, named)) for row in docs.select("doc_id", "text").collect()]
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r.items) for r in found) == sorted(want)
    assert sum(n_hit > 0 for _, _, n_hit, _ in want) > 40


def test_large_segments_with_many_words(spark, scratch):
    draw = random.Random(5)
    # Made-up words: so many in one segment that word number times segment size needs over 32 bits.
    made = [" ".join(f"w{draw.randrange(80_000)}" for _ in range(1_000)) for _ in range(400)]
    passages = [" ".join(text.split()[100:140]) for text in made[::10]]
    docs = documents(spark, [f"{text} {passages[n % 40]}" for n, text in enumerate(made)]).coalesce(1)
    found = {r.doc_id: r for r in search(spark, scratch, docs, list(enumerate(passages))).collect()}
    assert spark.read.parquet(f"{scratch}/index").selectExpr("max(size(words)) > 50000").first()[0]
    for number in range(400):
        items = {str(number % 40)} | ({str(number // 10)} if number % 10 == 0 else set())
        assert found[number]["items"] == sorted(items)
        assert found[number].n_hit == 40 * (1 + (number % 10 == 0))


def test_a_large_index_is_stored_in_small_row_groups(spark, scratch):
    # Made-up words, 500,000 different ones in each document.
    words = F.transform(F.sequence(F.lit(1), F.lit(500_000)), lambda n: F.hex(n * (F.col("id") + 7)))
    docs = spark.range(0, 4, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    write_index(docs, f"{scratch}/index")
    files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{scratch}/index/*.parquet")]
    groups = [file.row_group(n) for file in files for n in range(file.num_row_groups)]
    assert len(groups) > 1
    assert max(group.total_byte_size for group in groups) < 20_000_000


def test_near_matches_allow_small_changes(spark, scratch):
    item = "the quick brown fox jumps over the lazy dog near a quiet river bank today"
    changed = item.replace("fox jumps", "fox often jumps")
    docs = documents(spark, [f"before {item} after", f"before {changed} after", " ".join(reversed(item.split()))])
    found = search(spark, scratch, docs, [(7, item)]).orderBy("doc_id").collect()
    assert [row["items"] for row in found] == [["7"], [], []]
    assert [row.near_items for row in found] == [["7"], ["7"], []]


def test_a_twentieth_of_the_words_contaminates(spark):
    rows = spark.createDataFrame([(0, 0), (1, 20), (1, 21), (13, 260), (13, 261)], "n_hit long, n_words long")
    assert [r[0] for r in rows.select(contaminated()).collect()] == [False, True, False, True, False]


def test_empty_tables(spark, scratch):
    docs = documents(spark, texts(3))
    assert search(spark, scratch, docs, []).agg(F.sum("n_hit")).first()[0] == 0
    assert search(spark, f"{scratch}/none", documents(spark, []), [(1, "some words")]).count() == 0

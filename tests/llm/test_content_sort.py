import re
from collections import defaultdict
from hashlib import sha256

from tests.llm.rows import ODD_TEXTS, documents, odd_documents, texts
from wastelens.llm.content_sort import find_copies


def plain(text):
    return re.sub("[\\x20\\x09-\\x0D]+", " ", text or "")


def check(docs):
    groups = defaultdict(list)
    for row in docs.select("doc_id", "text").collect():
        groups[plain(row.text)].append(row.doc_id)
    want = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        want += [(i, first, len(ids), sha256(text.encode()).hexdigest()) for i in ids]
    found = find_copies(docs).collect()
    order = str
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=order) == sorted(want, key=order)
    kept = [row for row in found if row.kept]
    assert all(row.doc_id == row.keep_id for row in kept)
    assert len(kept) == len({row.text_sha256 for row in kept}) == len(groups)


def test_copies_are_those_of_brute_force(spark):
    made = texts(60)
    same = [text.replace(" ", "\t \n") for text in made[::3]] + made[::2]
    check(odd_documents(spark).unionByName(documents(spark, made + same, 100), allowMissingColumns=True))


def test_groups_that_reach_over_several_tasks(spark):
    # Two thirds of the rows are copies of two texts that begin alike.
    hot = ["the same text " * 5, "the same text " * 5 + "twice"]
    made = ODD_TEXTS + hot * 400 + texts(200) + ["one"] * 50
    docs = documents(spark, made).repartition(8)
    check(docs)
    partitions = docs.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        # Small tasks stay apart, so that borders lie within the groups.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        check(docs)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions)


def test_no_documents(spark):
    assert find_copies(documents(spark, [])).count() == 0

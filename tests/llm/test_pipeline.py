"""Each pipeline stage's documents against brute force, over odd rows too."""

from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import documents, odd_documents, texts
from tests.llm.test_decontamination import matches
from tests.llm.test_simhash import edited, fingerprint, groups_of
from tests.llm.test_text_rules import kept_lines, measures


@pytest.fixture()
def folder(spark, scratch):
    """A data folder with a benchmark of eight passages, one of them without text."""
    items = [(f"item{n}", " ".join(text.split()[:30])) for n, text in enumerate(texts(7, 7))] + [("none", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def with_odd_rows(spark, made):
    """The texts from id 100 on, after rows with null and repeated ids, repeated rows and clashing names."""
    return odd_documents(spark).unionByName(documents(spark, made, 100), allowMissingColumns=True)


def ids_and_texts(rows):
    return Counter((row.doc_id, row.text) for row in rows)


def test_good_documents_stay_whole(spark, folder):
    prose = [f"{text}\n{texts(1, 50 + n)[0]}" for n, text in enumerate(texts(30, 4))]
    bars = ["\n".join(f"Home{n} | About | Contact | Shop | Help" for n in range(40))] * 3
    docs = with_odd_rows(spark, prose + bars)
    found = pipeline.keep_good_documents(spark, docs, folder)
    assert found.columns == docs.columns
    want = ids_and_texts(row for row in docs.collect() if not measures(row.text)[-1] and "About" not in row.text)
    assert ids_and_texts(found.collect()) == want
    assert found.where("n_chars <> length(text)").isEmpty()


def test_shared_lines_go_and_documents_stay(spark, folder):
    docs = with_odd_rows(spark, [f"{text}\nShared line\n" for text in texts(15, 4)] + ["shared LINE"])
    rows = docs.collect()
    found = pipeline.drop_common_lines(spark, docs, folder)
    assert found.columns == docs.columns
    all_texts = [row.text for row in rows]
    assert ids_and_texts(found.collect()) == Counter((row.doc_id, kept_lines(all_texts, row.text, 10)[0]) for row in rows)


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    long_texts = [" ".join(texts(6, seed)).replace("\n", " ") for seed in range(6)]
    docs = with_odd_rows(spark, [edited(text, n) for text in long_texts for n in range(8)] + texts(20, 99))
    rows = docs.collect()
    prints = [fingerprint(row.text) for row in rows]
    root = groups_of(range(len(rows)), [(a, b) for a, b in combinations(range(len(rows)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4])
    least = {}
    for n, row in enumerate(rows):
        key = (row.doc_id is None, row.doc_id or 0)
        least[root[n]] = min(least.get(root[n], key), key)
    found = pipeline.keep_one_of_near_copies(spark, docs, folder)
    assert found.columns == docs.columns
    assert sorted((row.doc_id is None, row.doc_id or 0) for row in found.collect()) == sorted(least.values())


def test_documents_with_benchmark_passages_go(spark, folder):
    items = [tuple(row) for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    made = [f"{text} {items[n % 7][1].upper() if n % 2 else ''}" for n, text in enumerate(texts(30, 4))]
    # Thirteen words of an item in a long text are less than a twentieth.
    made.append(f"{' '.join(texts(12, 5))} {' '.join(items[0][1].split()[:13])}")
    docs = with_odd_rows(spark, made)

    def stays(text):
        n_words, n_hit, _ = matches(text, items)
        return not n_hit or 20 * n_hit < n_words

    rows = docs.collect()
    found = pipeline.drop_contaminated(spark, docs, folder)
    assert found.columns == docs.columns
    assert ids_and_texts(found.collect()) == ids_and_texts(row for row in rows if stays(row.text))
    assert 10 <= sum(not stays(row.text) for row in rows) < len(rows)
    assert stays(made[-1])


def test_packed_pieces_cover_every_document(spark, folder):
    docs = with_odd_rows(spark, texts(20, 4))
    pieces = pipeline.pack(spark, docs, folder).collect()
    starts = Counter(row.doc_id for row in pieces if row.start == 0)
    assert starts == Counter(row.doc_id for row in docs.collect())
    assert sum(row.length for row in pieces) == sum(row.doc_tokens for row in pieces if row.start == 0)


def test_all_stages_over_a_folder_and_over_no_documents(spark, folder):
    prose = [f"{text}\n{texts(1, 50 + n)[0]}" for n, text in enumerate(texts(30, 4))]
    documents(spark, [*prose, *prose[:10], "", None]).write.parquet(f"{folder}/documents.parquet")
    kept = {row.doc_id for row in pipeline.run(spark, folder).collect()}
    assert kept and kept <= set(range(30))
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0

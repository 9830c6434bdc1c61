import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, texts
from wastelens.llm import line_dedup, quality_rules
from wastelens.llm.line_dedup import CuckooFilter, LineIndex

SPACE = " \t\n\x0b\x0c\r"


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def kept_lines(all_texts, text, least):
    in_documents = Counter(key for other in all_texts for key in {line_key(x) for x in (other or "").split("\n")})
    lines = (text or "").split("\n")
    return "\n".join(x for x in lines if not line_key(x) or in_documents[line_key(x)] < least), len(lines)


def test_common_lines_go_from_all_documents(spark):
    shared = ["  Read More\t", "read more", "READ MORE ", "Élan", "élan"]
    made = [f"{text}\n{shared[n % 5]}\nown {n}\n\n" for n, text in enumerate(texts(30))]
    docs = odd_documents(spark).unionByName(documents(spark, made, 100), allowMissingColumns=True)
    rows = docs.select("doc_id", "text").collect()
    want = sorted((r.doc_id or -1, *kept_lines([x.text for x in rows], r.text, 10)) for r in rows)
    found = LineIndex.build(docs, 10).clean(docs).select("doc.doc_id", "kept", "n_lines", "n_dropped").collect()
    assert sorted((r.doc_id or -1, r.kept, r.n_lines) for r in found) == want
    assert all(r.n_lines - r.n_dropped == (r.kept.count("\n") + 1 if r.n_dropped < r.n_lines else 0) for r in found)


def test_deleting_documents_restores_their_lines(spark):
    first = documents(spark, [f"{text}\nshared line\n" for text in texts(6)])
    more = documents(spark, [f"{text}\nshared line\nother line" for text in texts(6, 2)], 50)
    alone = LineIndex.build(first, 8)
    both = alone.insert(more)
    assert alone.clean(first).agg(F.sum("n_dropped")).first()[0] == 0
    assert both.clean(first).agg(F.sum("n_dropped")).first()[0] == 6
    back = both.delete(more)
    assert back.clean(first).agg(F.sum("n_dropped")).first()[0] == 0
    assert sorted(back.counts.collect()) == sorted(alone.counts.collect())
    held = [CuckooFilter(bytes(row.data)) for row in back.filters.collect()]
    assert sum(int((x.tables > 0).sum()) for x in held) == 0


def test_filters_are_asked_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    monkeypatch.setattr(line_dedup, "SHARDS_PER_ROUND", 2)
    docs = documents(spark, [f"only {n}\nl1\nl2\nl3\nl4\nl5\nl6\nl7" for n in range(5)])
    index = LineIndex.build(docs, 5)
    assert index.shards == 4
    assert index.clean(docs).select("n_dropped").distinct().collect() == [(7,)]


def test_cuckoo_filter_holds_what_was_added_and_not_removed():
    # Two numbers make a key.
    keys = np.random.default_rng(1).integers(0, 2**64, 160_000, np.uint64)
    held = CuckooFilter()
    held.add(keys[:140_000])
    assert len(held.tables) == 2 and held.holds(keys[:140_000]).all()
    assert held.holds(keys[140_000:]).mean() < 0.002
    held.remove(keys[:70_000])
    assert held.holds(keys[70_000:140_000]).all()
    assert held.holds(keys[:70_000]).mean() < 0.002


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    often = Counter(windows)
    covered = {n + k for n, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, repeats, len(covered), failed


def test_measures_match_brute_force(spark):
    passage = "this passage of nine words comes back here again"
    made = [
        f"{passage} {passage} and more",
        f"{texts(1)[0]}\n{passage}\nx\n{passage} y\nx\nx",
        f"{' '.join(texts(9))} {passage} {passage[5:]}",
        "# * $ % & | < > word",
    ]
    docs = odd_documents(spark).unionByName(documents(spark, made, 100), allowMissingColumns=True)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = quality_rules.clean_lines(docs).select("doc.doc_id", "doc.text", *names, "kept").collect()
    assert len(found) == docs.count()
    for row in found:
        assert tuple(row[name] for name in names) == measures(row.text), row
        assert not (row.kept and row.base_failed)


def test_frames_go_and_prose_stays(spark):
    prose = "\n".join(texts(4))
    bars = "\n".join(f"Home{n} | About | Contact | Shop | Help" for n in range(60))
    docs = documents(spark, [prose, f"Home | About | Contact\n{prose}\n\nAll rights reserved.", f"{texts(1)[0]} end\n{bars}"])
    found = quality_rules.clean_lines(docs).orderBy("doc.doc_id").collect()
    assert [row.kept for row in found] == [True, True, False]
    assert found[0].cleaned == prose
    assert found[1].cleaned == f"{prose}\n"


def test_only_short_lines_are_notices(spark):
    paragraphs = [
        "Copyright law protects the authors of books, songs and films, and it also says for how long after their "
        "death nobody else may print, play or show what they made.",
        "Закон об авторском праве copyright",
        "版权 copyright 法",
    ]
    notices = ["© 2020 Example Ltd.", " » Read more", "— Copyright 2021 by the authors", "* Back to top"]
    docs = documents(spark, [paragraphs[0], "\n".join(paragraphs + notices)])
    found = quality_rules.clean_lines(docs).orderBy("doc.doc_id").collect()
    assert found[0].kept
    assert [row.cleaned for row in found] == [paragraphs[0], "\n".join(paragraphs)]


def test_good_lines_with_symbols_stay(spark):
    # Made up for the test, like the Chinese paragraphs below.
    good = ["Salt & pepper", "Profit rose 5%", "# Introduction", "* two eggs", "Costs $5 today", "**Now** or **never**", "Why?!", "a | b"]
    bars = ["Home | About | Contact", "Shop > Shoes > Boots", "| Help | Login |", "Buy!!! now!!! here!!!", "*** *** ***"]
    docs = documents(spark, ["\n".join(good + bars)])
    assert quality_rules.clean_lines(docs).first().cleaned == "\n".join(good)


def test_scripts_without_spaces_are_judged_by_characters(spark):
    paragraphs = [f"报告第{n}段写道，销售额增长了百分之{n}，也就是{n}%，公司&合作伙伴对此表示满意并将继续投资。" for n in range(30)]
    bars = [" | ".join(f"{word} {n}" for word in ("Home", "News", "About us", "Help", "Contact us")) for n in range(5)]
    found = quality_rules.clean_lines(documents(spark, ["\n".join(paragraphs), "\n".join(paragraphs + bars)])).collect()
    assert all(row.kept and not row.base_failed and row.cleaned == "\n".join(paragraphs) for row in found)


def test_quality_rules_use_no_python_on_executors(spark):
    plan = quality_rules.clean_lines(documents(spark, texts(2)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan

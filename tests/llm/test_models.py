import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, texts
from wastelens.llm import language_model, personal_data, sharding, toxicity
from wastelens.llm.personal_data import find_disguised, find_plain


def test_shards_fit_their_limit_and_only_full_ones_split(spark):
    docs = documents(spark, texts(300) + ["long " * 3000, None, ""])
    rows = sharding.assign_shards(docs, max_bytes=8000).select("doc.doc_id", "shard", "n_bytes").collect()
    assert len(rows) == 303
    shards, number = Counter(), Counter(row.shard for row in rows)
    for row in rows:
        shards[row.shard] += row.n_bytes
    assert all(size <= 8000 or number[shard] == 1 for shard, size in shards.items())
    for shard in shards:
        # No shard lies within another, and the two halves of a split were too large together.
        assert not any(other != shard and other.startswith(shard) for other in shards)
        assert sum(size for other, size in shards.items() if other.startswith(shard[:-1])) > 8000


def test_small_documents_beside_a_long_one_share_a_shard(spark):
    # The long text needs shards of its own size; the others fit into a few.
    docs = documents(spark, ["long " * 40_000, *texts(20)])
    rows = sharding.assign_shards(docs, max_bytes=20_000).select("doc.doc_id", "shard").collect()
    assert len(rows) == 21
    assert len({row.shard for row in rows}) <= 8


@pytest.mark.parametrize("tasks", [1, 7])
def test_equal_rows_are_split_too(spark, tasks):
    equal = spark.range(0, 2000, 1, tasks).selectExpr("0L doc_id", f"'{'the same text ' * 11}' text", "'' lang", "'' source", "0L n_chars")
    docs = equal.union(documents(spark, texts(40), 10)).union(documents(spark, ["x" * 20_000], 99)).union(documents(spark, ["x" * 20_000], 99))
    rows = sharding.assign_shards(docs, max_bytes=10_000).select("doc.doc_id", "shard", "n_bytes").collect()
    assert Counter(row.doc_id for row in rows) == Counter({0: 2000, 99: 2} | {10 + n: 1 for n in range(40)})
    shards, number = Counter(), Counter(row.shard for row in rows)
    for row in rows:
        shards[row.shard] += row.n_bytes
    assert all(size <= 10_000 or number[shard] == 1 for shard, size in shards.items())
    assert not any(one != other and one.startswith(other) for one in shards for other in shards)


def test_shards_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = sharding.assign_shards(docs, max_bytes=500)
    assert found.count() == docs.count()
    assert found.select("doc.*").columns == docs.columns
    assert sharding.assign_shards(documents(spark, [])).count() == 0


# Made-up identifiers; the card number only passes the check digit.
@pytest.mark.parametrize(
    "text, want",
    [
        ("mail a.b+c@mail.example.com, or x@y", [("a.b+c@mail.example.com", "email")]),
        ("@@a@b.c@d.e", [("a@b.c", "email")]),
        ("at 10.0.0.255 and 1.2.3.256 and 1.2.3.4.5.6.7.8", [("10.0.0.255", "ip"), ("1.2.3.4", "ip"), ("5.6.7.8", "ip")]),
        ("card 4111 1111-1111 1111.", [("4111 1111-1111 1111", "card")]),
        ("card 4111 1111 1111 1112", []),
        ("call +1 (555) 010-9999 now", [("+1 (555) 010-9999", "phone")]),
        ("call +1 555", []),
        ("é+15550109999", [("+15550109999", "phone")]),
    ],
)
def test_plain_identifiers(text, want):
    assert [(text[start:end], kind) for start, end, kind in find_plain(text)] == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("write to jane dot doe at example dot com today", [("jane dot doe at example dot com", "email")]),
        ("write to jane.doe [at] example [dot] com today", [("jane.doe [at] example [dot] com", "email")]),
        ("jane(at)example.com", [("jane(at)example.com", "email")]),
        ("jаne@exаmple.com", [("jаne@exаmple.com", "email")]),
        ("call five five five zero one zero nine nine nine nine now", [("five five five zero one zero nine nine nine nine", "phone")]),
        ("call plus one five five five zero one zero nine nine nine nine", [("plus one five five five zero one zero nine nine nine nine", "phone")]),
        ("server １０.０.０.１ here", [("１０.０.０.１", "ip")]),
        ("We met at noon. A dot on the map, at one or two places, looked fine.", []),
        ("one two three and four", []),
        ("write to jane @ example.com", [("jane @ example.com", "email")]),
        ("write to jane at example.com.", [("jane at example.com", "email")]),
        ("jane dot doe at mail.example.org", [("jane dot doe at mail.example.org", "email")]),
        ("jane at example dot com dot thanks", [("jane at example dot com", "email")]),
        ("call 555 zero one zero 9999 now", [("555 zero one zero 9999", "phone")]),
        ("call 555 010 9999 one of these days", []),
        ("ｊane@example.com", [("ｊane@example.com", "email")]),
        ("item at page dot matrix", []),
        ("We looked at this.It was fine. Find more at example.com or visit us at example dot com.", []),
        ("plain a@example.com at example dot", []),
    ],
)
def test_disguised_identifiers(text, want):
    assert [(text[start:end], kind) for start, end, kind in find_disguised(text, find_plain(text))] == want


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "a@" * 100_000, "at dot " * 40_000, "five " * 40_000, "+1" * 100_000, "1 " * 100_000, "a.b at " * 40_000, "a @ " * 50_000):
        find_disguised(run, find_plain(run))


# Made-up identifiers, with no other word that hints at a disguise.
@pytest.mark.parametrize(
    "text, want",
    [
        ("5 5 5 zero 1 0 zero 9 9 9 9", (0, 27, "phone")),
        ("jane { at } example.com", (0, 23, "email")),
        ("jane [ @ ] example.com", (0, 22, "email")),
        ("jane@example ( . ) com", (0, 22, "email")),
    ],
)
def test_rare_disguises_are_found_without_other_hints(text, want):
    assert find_disguised(text, find_plain(text)) == [want]


def plain_by_patterns(text):
    """Plain identifiers as the patterns state them, without any shortcut."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(*m.span(), "ip")] if all(int(part) <= 255 for part in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(x) for x in m[0] if x.isdigit()][::-1]
        total = sum(digits[::2]) + sum(2 * x - 9 * (x > 4) for x in digits[1::2])
        found += [(*m.span(), "card")] if 14 <= len(digits) <= 19 and total % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(*m.span(), "phone")] if 10 <= sum(x.isdigit() for x in m[0]) <= 15 else []
    return sorted(found, key=lambda x: (x[0], personal_data.KINDS.index(x[2])))


def test_plain_identifiers_are_those_of_the_patterns():
    draw = random.Random(5)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "é", "１", "\n", "0", "12", "255", "256", "4111", "1111", "x@y.z", "10.0.0.1", "4111 1111-11111111"]
    kinds = Counter()
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 25)))
        found = find_plain(text)
        assert found == plain_by_patterns(text), text
        kinds.update(kind for *_, kind in found)
    assert min(kinds[kind] for kind in personal_data.KINDS) > 100


def test_personal_data_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = personal_data.find_personal_data(docs)
    assert found.count() == docs.count()
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def graded_texts(count, seed):
    """Texts with grades 0 to 3: as many rude words (made up) as the grade says."""
    draw, made = random.Random(seed), []
    for text in texts(count, seed):
        grade = draw.choice([0, 0, 0, 1, 2, 3])
        rude = draw.sample(["zounds", "poltroon", "knave,", "Scoundrel!"], k=grade)
        made.append((" ".join([text.split("\n")[0], *rude]), grade))
    return made


def test_severity_of_held_out_texts(spark):
    made = graded_texts(1500, 11)
    docs = documents(spark, [text for text, _ in made])
    labels = spark.createDataFrame([(n, grade) for n, (_, grade) in enumerate(made)] + [(None, 1), (5000, 2), (3, None)], "doc_id long, grade int")
    model = toxicity.train(docs.where("doc_id < 1000"), labels, "grade")
    assert (np.diff(model.thresholds) > 0).all()
    found = toxicity.predict(docs.where("doc_id >= 1000"), model).collect()
    grades = {n: grade for n, (_, grade) in enumerate(made)}
    assert np.mean([row.grade == grades[row.doc_id] for row in found]) > 0.9
    assert np.mean([row.toxic == (grades[row.doc_id] > 0) for row in found]) > 0.97
    assert np.corrcoef([row.severity for row in found], [grades[row.doc_id] for row in found])[0, 1] > 0.9
    odd = odd_documents(spark)
    assert toxicity.predict(odd, model).count() == odd.count()


def test_nothing_to_learn_from(spark):
    docs = documents(spark, texts(3))
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, grade int"), "grade")
    assert [row.grade for row in toxicity.predict(docs, model).collect()] == [0, 0, 0]


def test_counts_match_brute_force_and_context_helps(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 60)
    draw, made = random.Random(3), []
    for number in range(900):
        # Two made-up languages with words of their own.
        words = [f"{'ab'[number % 2]}{int(draw.paretovariate(0.7)) % 300}" for _ in range(draw.randint(1, 60))]
        made.append(" ".join(words).upper())
    docs = documents(spark, made[:600] + ["", None])
    new = documents(spark, made[600:], 1000).union(odd_documents(spark).select(docs.columns))
    model = language_model.train(docs)
    counts = Counter(word for text in made[:600] for word in text.lower().split())
    counts["\n"] = 602
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (sum(counts.values()), len(counts))
    found = language_model.score(new, model).collect()
    texts_by_id = {row.doc_id: row.text for row in new.where("doc_id >= 1000").collect()}
    assert len(found) == new.count()
    base, score = 0.0, 0.0
    for row in found:
        assert row.score < 0
        if row.doc_id is not None and row.doc_id >= 1000:
            tokens = [*texts_by_id[row.doc_id].lower().split(), "\n"]
            want = sum(math.log10(counts[token] + 1) for token in tokens)
            assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[token] > 0 for token in tokens))
            assert row.log_counts == pytest.approx(want)
            base += want - len(tokens) * math.log10(sum(counts.values()) + len(counts) + 1)
            score += row.score
    assert score > base


def test_context_tells_apart_words_of_one_class(spark):
    draw = random.Random(5)

    def made_up_text() -> str:
        """Twenty words that always follow each other in the same order, from any of them on."""
        start = draw.randrange(20)
        return " ".join(f"w{(start + i) % 20}" for i in range(40))

    model = language_model.train(documents(spark, [made_up_text() for _ in range(2000)]))
    counts = model.vocabulary.group_counts
    # With the end of texts, 21 tokens: all in the first class.
    assert (counts[: language_model.WIDTH] > 0).sum() == 21 and counts[language_model.WIDTH :].sum() == 0
    found = language_model.score(documents(spark, [made_up_text() for _ in range(20)]), model).collect()
    by_counts = math.log10(1 / 20)
    assert all(row.score / row.n_tokens > by_counts / 4 for row in found)
    shuffled = documents(spark, [" ".join(draw.sample(made_up_text().split(), 40)) for _ in range(20)])
    assert max(row.score for row in language_model.score(shuffled, model).collect()) < min(row.score for row in found)


def test_slopes_are_summed_by_feature():
    draw = np.random.default_rng(7)
    often = language_model.OFTEN
    # Features met once, just as often as the limit, once more than that, and in most rows.
    feature = np.repeat([9, 0, 65535, 300, 4, 5], [1, often, often + 1, 5000, 2, 1]).astype(np.uint16)
    for batch in draw.permutation(feature), feature[:1], np.full(language_model.BATCH, 3, np.uint16):
        rows = draw.normal(size=(len(batch), language_model.WIDTH)).astype(np.float32)
        found, met, sums = language_model._sum_by(batch, rows)
        assert dict(zip(found.tolist(), met.tolist(), strict=True)) == Counter(batch.tolist())
        for number, total in zip(found, sums, strict=True):
            assert total == pytest.approx(rows[batch == number].sum(axis=0, dtype=float), abs=1e-2)


def test_language_model_of_no_documents(spark):
    docs = documents(spark, [])
    model = language_model.train(docs)
    assert language_model.score(docs, model).count() == 0
    assert language_model.score(documents(spark, texts(2)), model).agg(F.sum("n_known")).first()[0] == 0

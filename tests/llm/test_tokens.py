import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import ODD_TEXTS, documents, odd_documents, texts
from wastelens.llm import packing, token_files
from wastelens.llm.tokens import WordEncoder, tokenizer_definition


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_definition())


def whole_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_words_give_the_ids_of_whole_texts(encoder):
    made = [text or "" for text in ODD_TEXTS] + texts(50)
    made += ["İstanbul ΑΣ é 'S don't'll 12a3!!! <|ENDOFTEXT|>x µ ª ﬁ ẞ ÷ |||", "a b　c"]
    ids, sizes = encoder.encode(pa.array(made), 2)
    want = [whole_ids(encoder, text) for text in made]
    assert sizes.tolist() == [len(x) for x in want]
    assert ids.tolist() == sum(want, [])


def test_forms_of_a_word_are_encoded_once():
    encoder = WordEncoder(tokenizer_definition())
    encoder.encode(pa.array(["Émile tea, TEA", "émile. Tea émile, tea."]), 2)
    assert set(encoder.cache) == {"émile", "tea", ",", ".", ""}


def test_tokenizers_that_join_words_are_refused():
    with pytest.raises(ValueError):
        WordEncoder(tokenizer_definition(name="byte_bpe_50k.json"))


def test_code_lengths_are_optimal_and_limited():
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 50, 40)
    lengths = token_files.code_lengths(counts)
    assert (lengths[counts == 0] == 0).all()
    # Without a limit in reach, the cost is that of merging the two rarest again and again.
    weights, cost = sorted(counts[counts > 0].tolist()), 0
    while len(weights) > 1:
        pair = weights.pop(0) + weights.pop(0)
        cost += pair
        weights = sorted([*weights, pair])
    assert (lengths * counts).sum() == cost
    steep = token_files.code_lengths(np.array([2**n for n in range(40)]))
    assert steep.max() == 16 and (0.5**steep).sum() == 1
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5000])
def test_codes_round_trip(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 3000
    code = token_files.Code(token_files.code_lengths(np.bincount(ids, minlength=3000)))
    assert code.unpack(*code.pack(ids), count).tolist() == ids.tolist()


def test_token_files_hold_all_documents_in_order(spark, encoder, scratch):
    docs = odd_documents(spark).repartition(5)
    token_files.write_token_files(docs, f"{scratch}/files")
    found = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    rows = docs.select("doc_id", "text").collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.token_ids)) for r in found) == sorted(
        (r.doc_id is not None, r.doc_id or 0, np.array(whole_ids(encoder, r.text), "<u4").tobytes()) for r in rows
    )
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    sizes = [len(r.token_ids) // 4 for r in found]
    assert [r.start for r in found] == [sum(sizes[:n]) for n in range(len(sizes))]


def test_no_documents_make_empty_token_files(spark, scratch):
    token_files.write_token_files(documents(spark, []), f"{scratch}/files")
    assert token_files.read_token_files(spark, f"{scratch}/files").count() == 0


def test_pieces_hold_each_id_once_without_padding(spark, encoder):
    docs = odd_documents(spark)
    pieces = packing.pack_documents(docs, window=64).toPandas()
    by_sequence = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, sequence in by_sequence:
        assert (sequence["length"].cumsum() - sequence["length"] == sequence["offset"]).all()
        total = int(sequence["length"].sum())
        assert total <= 64 and total & (total - 1) == 0
    assert (pieces["token_ids"].map(len) == 4 * pieces["length"]).all()
    want = sum(len(whole_ids(encoder, row.text)) for row in docs.select("text").collect())
    assert pieces["length"].sum() == want
    for row in docs.where("doc_id >= 12 and doc_id < 20").collect():
        own = pieces[pieces["doc_id"] == row.doc_id].sort_values("start")
        ids = np.array(whole_ids(encoder, row.text), "<u4").tobytes()
        assert zlib.crc32(b"".join(own["token_ids"])) == zlib.crc32(ids)
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_a_seed_is_followed_by_its_best_match():
    draw = np.random.default_rng(5)
    documents_ids = [draw.integers(100 * topic, 100 * topic + 40, 20) for topic in (1, 2, 3, 1, 2, 3)]
    sizes = np.full(6, 20)
    pieces = packing.pack_shard(np.concatenate(documents_ids), sizes, window=32)
    order = list(dict.fromkeys(piece[0] for piece in pieces))
    assert order[:2] == [0, 3]


def test_a_match_counts_all_shared_tokens():
    # All shared tokens are equally rare; the last document has twice as many of them as the second.
    documents_ids = [np.arange(120), np.arange(40), np.arange(200, 280), np.arange(40, 120)]
    sizes = np.array([len(x) for x in documents_ids])
    pieces = packing.pack_shard(np.concatenate(documents_ids), sizes, window=256)
    assert [piece[0] for piece in pieces][:2] == [0, 3]


def test_places_sort_like_their_numbers():
    keys = np.random.default_rng(2).choice([0, 1, 127, 128, 255, 256, 1 << 40], (300, 3))
    found = packing.places(list(keys.T))
    assert keys[np.argsort(found, kind="stable")].tolist() == sorted(keys.tolist())


def test_shards_end_where_their_share_of_the_tokens_does():
    sample = packing.places([np.array([3, 0, 2, 1, 4])])
    ends = packing.shard_ends(sample, np.array([1, 6, 1, 2, 2]), 2)
    assert np.searchsorted(ends, sample).tolist() == [1, 0, 1, 1, 1]


def test_related_documents_far_apart_share_a_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1 << 17)
    related = "volcano lava crater eruption ash magma"
    between = [f"{word} and then more of it " * 4000 for word in ("tea", "milk", "bread", "salt", "rice") * 10]
    docs = documents(spark, [related, *between, related + " again"]).coalesce(1)
    pieces = packing.pack_documents(docs).collect()
    first, last = ({x.sequence_id for x in pieces if x.doc_id == doc} for doc in (0, len(between) + 1))
    assert first & last

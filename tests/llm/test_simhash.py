import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, texts
from wastelens.llm import simhash
from wastelens.llm.components import connected_components


def fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[n : n + size]) for n in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    """Smallest reachable node of each, by merging sets."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def edited(text, seed):
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(draw.randint(0, 2)):
        words[draw.randrange(len(words))] = "changed"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    long_texts = [" ".join(texts(6, seed)).replace("\n", " ") for seed in range(8)]
    made = [edited(text, n) for text in long_texts for n in range(12)] + texts(40, 99)
    docs = odd_documents(spark).select("doc_id", "text").union(documents(spark, made, 100).select("doc_id", "text"))
    rows = docs.collect()
    prints = [fingerprint(row.text) for row in rows]
    linked = [(a, b) for a, b in combinations(range(len(rows)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    root = groups_of(range(len(rows)), linked)
    least = {}
    for n, row in enumerate(rows):
        if row.doc_id is not None:
            least[root[n]] = min(least.get(root[n], row.doc_id), row.doc_id)
    want = sorted((r.doc_id or -1, prints[n], least.get(root[n], -1)) for n, r in enumerate(rows))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.fingerprint % 2**64, -1 if r.component_id is None else r.component_id) for r in found) == want
    assert len({r.component_id for r in found}) < len(found) - 60


def test_long_runs_of_hashes_are_counted_whole():
    draw = np.random.default_rng(2)
    sizes = np.array([3, 0, 70_000, 1])
    hashes = draw.integers(0, 2**64, sizes.sum(), np.uint64) | np.uint64(1 << 63)
    found, start = simhash._majority(hashes, sizes), 0
    for size, value in zip(sizes.tolist(), found.tolist(), strict=True):
        own, start = hashes[start : start + size], start + size
        bits = [int((own >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)]
        assert value == sum(1 << bit for bit, n in enumerate(bits) if 2 * n > size)


@pytest.mark.parametrize("size", [2, 20, 300])
def test_links_join_what_all_near_pairs_join(size):
    draw = np.random.default_rng(size)
    centres = draw.integers(0, 2**64, 5, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (size, 3)).astype(np.uint64)
    values = np.unique(centres[draw.integers(0, 5, size)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    group = np.zeros(len(values), np.int64)
    left, right = simhash.links_within_groups(group, values, 4)
    near = [(a, b) for a, b in combinations(values.tolist(), 2) if (a ^ b).bit_count() <= 4]
    assert all((a ^ b).bit_count() <= 4 for a, b in zip(left.tolist(), right.tolist(), strict=True))
    found = groups_of(values.tolist(), zip(left.tolist(), right.tolist(), strict=True)) if len(left) < 5000 else None
    found = groups_of(values.tolist(), list(zip(left.tolist(), right.tolist(), strict=True)))
    assert found == groups_of(values.tolist(), near)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 40)
    draw = np.random.default_rng(4)
    flips = np.uint64(1) << draw.integers(0, 30, (400, 3)).astype(np.uint64)
    values = np.unique(np.uint64(12345 << 40) ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]).view(np.int64).tolist()
    frame = spark.createDataFrame([(x,) for x in values], "fingerprint long")
    found = connected_components(simhash.near_links(frame)).select("root").distinct().count()
    near = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 4]
    assert found == len({x for x in groups_of(values, near).values()})


def test_components_of_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 160)] + [(100, 100), (101, 100), (None, 5)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long"))
    assert found.where(F.col("node") <= 40).select("root").distinct().collect() == [(0,)]
    assert found.where(F.col("node") >= 100).select("root").distinct().collect() == [(100,)]
    assert found.count() == 41 + 60
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0

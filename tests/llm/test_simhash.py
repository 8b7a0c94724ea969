"""Near duplicates against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscan.llm import simhash
from shelfscan.llm.components import connected_components


def components(names, links):
    """Smallest name reachable from each, by relabelling until nothing changes."""
    label = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_uses_the_same_hash_as_spark(spark):
    text = "One two\tTHREE\x0bfour  two three four Éclair"
    words = ["one", "two", "three", "four", "two", "three", "four", "Éclair"]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    df = spark.createDataFrame([(s,) for s in shingles], "s string")
    hashes = [r[0] & (2**64 - 1) for r in df.select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) == expected
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_index_finds_all_pairs():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64) * np.uint64(2)
    flips = [base ^ np.left_shift(np.uint64(1), rng.integers(0, 64, 300, dtype=np.uint64)) for _ in range(4)]
    index = simhash.GrayIndex(np.unique(np.concatenate([base, *flips])))
    found = {p for q, c in index.search(index.codes, 3) for p in zip(q.tolist(), c.tolist())}
    near = np.bitwise_count(index.codes[:, None] ^ index.codes[None, :]) <= 3
    assert found == set(map(tuple, np.argwhere(near).tolist()))


@pytest.mark.parametrize("distance", [0, 3])
def test_groups_are_those_of_all_pairs(spark, distance):
    rng = random.Random(distance)
    texts = [None, "", " \n", "Word", "word"]
    for _ in range(40):
        words = [str(rng.randrange(10**6)) for _ in range(120)]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = "changed"
            texts.append(" ".join(words))
    docs = list(enumerate(texts)) + [(700, texts[9]), (700, texts[9])]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("simhash", F.lit("own"))
    codes = {i: simhash.fingerprint(t, 3) for i, t in docs}
    links = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= distance]
    expected = components(codes, links)
    found = simhash.near_duplicates(df, 3, distance).collect()
    assert len(found) == len(docs)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    kept = [r["doc_id"] for r in simhash.keep_first(df, 3, distance).collect()]
    assert sorted(kept) == sorted(set(expected.values()))


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)]
    links += [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(5, 5)]
    links += [(rng.randrange(300, 420), rng.randrange(300, 420)) for _ in range(70)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = components({n for p in links for n in p}, links)
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in expected.items() if n != c}

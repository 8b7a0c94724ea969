"""The ball tree search finds exactly what comparing all pairs finds."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscan.llm import topk


def brute_force(queries, candidates, k):
    out = []
    for q, x in queries:
        if x:
            scored = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in candidates
                            if y and v != q and len(y) == len(x))
            out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_rows, spread", [(100_000, 50), (90, 50), (90, 1), (60, 2**29)])
def test_same_as_all_pairs(spark, monkeypatch, shard_rows, spread):
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(topk, "LEAF_ROWS", 8)
    rng = np.random.default_rng(spread)
    rows = [(int(i), v) for i, v in enumerate(rng.integers(-spread, spread + 1, (300, 6)).tolist())]
    # Many equal vectors, some of another length, and some that take no part.
    rows += [(i, rows[3][1]) for i in range(300, 420)] + [(i, [1, i]) for i in range(420, 424)]
    df = spark.createDataFrame(rows + [(500, None), (501, [])], "vec_id long, vector array<long>")
    queries = [r for r in rows if r[0] % 20 == 0]
    found = topk.largest_products(df.where("vec_id % 20 = 0"), df, 5)
    assert sorted(map(tuple, found.collect())) == brute_force(queries, rows, 5)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(1, [1]), (2, [-3])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, topk.largest_products(df, df, 5).collect())) == [(1, 1, 2, -3), (2, 1, 1, -3)]
    assert topk.largest_products(df.limit(0), df, 5).count() == 0
    assert topk.largest_products(df, df.limit(0), 5).count() == 0


def test_quantised_vectors_round_down_and_unusable_ones_go(spark):
    df = spark.createDataFrame(
        [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])],
        "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.quantise(df, 256).collect()] == [(1, [128, -1])]

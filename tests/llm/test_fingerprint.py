"""Winnowing against a direct implementation of its rule, and its promise about shared passages."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscan.llm import fingerprint
from shelfscan.llm.fingerprint import Winnower, add_fingerprints, as_text, likeness


def direct(winnow: Winnower, text: str):
    """The smallest hash of each window, the rightmost of equal ones."""
    points = np.array([ord(c) + 1 for c in text], dtype=np.uint64)
    gram = min(winnow.gram, len(text))
    hashes = [int(winnow._rolling(points[i:i + gram], gram)[0]) for i in range(len(text) - gram + 1)]
    window = min(winnow.window, len(hashes))
    return sorted({max((-hashes[i], i) for i in range(s, s + window))[::-1]
                   for s in range(len(hashes) - window + 1)})


@pytest.mark.parametrize("size", [1, 4, 5, 11, 12, 13, 40, 200])
def test_chosen_hashes_follow_the_rule(monkeypatch, size):
    monkeypatch.setattr(fingerprint, "SLICE", 16)
    winnow, rng = Winnower(5, 8), random.Random(size)
    for letters in ("ab", "abcdefgh é😀"):
        text = "".join(rng.choices(letters, k=size))
        hashes, positions = winnow(text)
        assert [(p, -h) for h, p in zip(hashes.tolist(), positions.tolist())] == direct(winnow, text)


def test_a_shared_passage_shares_a_hash():
    rng, winnow = random.Random(2), Winnower()

    def word(size):
        return "".join(rng.choices("abcdefghijklmnop ", k=size))

    for _ in range(200):
        passage = word(winnow.gram + winnow.window - 1)
        a, b = (winnow(word(rng.randint(0, 80)) + passage + word(80))[0] for _ in range(2))
        assert set(a) & set(b)


def test_odd_rows_and_likeness(spark):
    long = " ".join(map(str, range(150_000)))
    df = spark.createDataFrame([(1, None, ""), (2, "a", "b"), (3, long, long), (3, "abc", None)],
                               "doc_id long, a string, b string")
    rows = add_fingerprints(df, ["a", "b"]).select(
        "doc_id", likeness("a_hashes", "b_hashes").alias("near"),
        F.length(as_text("a_hashes")).alias("size")).collect()
    assert [r["near"] for r in rows] == [1.0, 0.0, 1.0, 0.0]
    assert rows[0]["size"] == 0 and rows[1]["size"] == 8
    assert add_fingerprints(df.limit(0), ["a"]).count() == 0

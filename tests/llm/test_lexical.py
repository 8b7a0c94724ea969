"""Ranked search finds what scoring every document finds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfscan.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def split(text):
    return TERM.findall((text or "").translate(LOWER))


def score_all(docs, items, k):
    """The definition, applied to every pair of an item and a document."""
    counted = [(doc_id, Counter(split(text))) for doc_id, text in docs if doc_id is not None]
    total = sum(1 for _, c in counted if c)
    words = sum(sum(c.values()) for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    queries = {}
    for item_id, text in items:
        queries.setdefault(item_id, set()).update(split(text))
    rows = []
    for item_id, query in queries.items():
        scored = []
        for doc_id, c in counted:
            if not c:
                continue
            m = 100 - 90 + 90 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in query if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def made_up(seed, size):
    """Invented documents with copies, rare and common words, and texts without any."""
    draw = random.Random(seed)
    words = ["the", "The", "loaf", "rye", "Ärger", "ärger", "x1", "naïve", "中文", "and", *[f"w{i}" for i in range(40)]]
    weights = [200, 100, 20, 10, 5, 5, 3, 3, 2, 90, *[2] * 40]
    texts = [", ".join(draw.choices(words, weights, k=draw.randrange(1, 60))) for _ in range(size)]
    texts += [texts[0]] * 30 + [None, "", " -- \x7f ", "unique"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(3, "loaf loaf"), (None, "loaf rye")]
    draw.shuffle(docs)
    items = [(1, texts[0]), (2, "The loaf"), (3, "nowhere"), (4, None), (5, texts[5] + " " + texts[9]),
             (2, "rye"), (None, "x1 naïve"), (6, "unique"), (6, "unique")]
    return docs, items


@pytest.mark.parametrize("terms", [60, 200_000])
def test_finds_what_scoring_every_document_finds(spark, monkeypatch, terms):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", terms)
    docs, items = made_up(4, 400)
    found = lexical.search_documents(
        spark.createDataFrame([(*d, "kept out") for d in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int"), 7)
    assert sorted(map(tuple, found.collect()), key=str) == score_all(docs, items, 7)


def test_small_shards_share_what_they_find(monkeypatch):
    draw = np.random.default_rng(2)
    docs, terms = np.divmod(np.unique(draw.integers(0, 300 * 12, 1500)), 12)
    impacts, doc_ids = draw.integers(0, 9, len(docs)), draw.permutation(300)
    for query in (np.array([0, 3, 4]), np.array([7]), np.arange(12)):
        scores, found = np.zeros(5, np.int64), np.full(5, np.iinfo(np.int64).min)
        for part in range(6):
            own = docs % 6 == part
            scores, found = lexical.PostingIndex(doc_ids, docs[own], terms[own], impacts[own]).search(
                query, scores, found)
        total = np.bincount(docs, impacts * np.isin(terms, query), 300)
        best = np.lexsort((doc_ids, -total))[:5]
        assert scores.tolist() == total[best].tolist() and found.tolist() == doc_ids[best].tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "loaf")], "item_id long, text string")
    assert lexical.search_documents(docs, items).count() == 0
    assert lexical.search_documents(docs.union(items), items.limit(0)).count() == 0

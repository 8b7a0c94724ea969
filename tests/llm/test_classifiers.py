"""Both classifiers: held-out accuracy on made-up texts, and the odd rows they must score."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfscan.llm import quality, toxicity
from shelfscan.llm.training import fit_isotonic, held_out

WORDS = "the bread rises slowly while our oven warms and every loaf waits for its turn".split()
# Made up for the tests: junk that marks a text as bad, and a harmless stand-in for insults.
JUNK, INSULT = "CLICK!!", "grumblefrotz"


def sentence(rng: random.Random, size: int = 40) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(size))


def tables(spark, column: str, spoil):
    """Every third text is spoilt; the spoilt ones have the rarer label value."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(600):
        text, spoilt = sentence(rng), i % 3 == 0
        docs.append((i, spoil(rng, text) if spoilt else text))
        labels.append((i, int(spoilt) if column == "toxic" else int(not spoilt)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, f"doc_id long, {column} int"))


def held_out_accuracy(scored, labels, column: str, threshold: float) -> float:
    rows = scored.join(labels, "doc_id").where(held_out("doc_id")).toPandas()
    assert len(rows) > 50
    return float(np.mean((rows["score"] >= threshold) == (rows[column] == 1)))


def test_quality_tells_junk_from_text(spark):
    docs, labels = tables(spark, "quality", lambda rng, t: " ".join(
        w.upper() + JUNK for w in t.split()))
    model = quality.fit_quality(docs, labels)
    assert held_out_accuracy(quality.score_quality(docs, model), labels, "quality", 0.3) > 0.95


def test_toxicity_finds_a_single_word(spark):
    def insert(rng, text):
        words = text.split()
        words.insert(rng.randrange(len(words)), INSULT)
        return " ".join(words)

    docs, labels = tables(spark, "toxic", insert)
    model = toxicity.fit_toxicity(docs, labels)
    assert held_out_accuracy(toxicity.score_toxicity(docs, model), labels, "toxic", 0.5) > 0.95


@pytest.mark.parametrize("fit, score, column", [
    (quality.fit_quality, quality.score_quality, "quality"),
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic")])
def test_odd_rows_get_a_score(spark, fit, score, column):
    docs, labels = tables(spark, column, lambda rng, t: t.upper())
    model = fit(docs, labels)
    # `score` is replaced, other columns stay.
    odd = spark.createDataFrame(
        [(1, None, "x"), (1, None, "x"), (None, "", "y"), (2, "word " * 200_000, None)],
        "doc_id long, text string, score string")
    rows = score(odd, model).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if not r["text"]}) == 1
    assert score(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("fit, score, column", [
    (quality.fit_quality, quality.score_quality, "quality"),
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic")])
def test_without_labels_all_texts_score_alike(spark, fit, score, column):
    docs, labels = tables(spark, column, lambda rng, t: t.upper())
    assert score(docs, fit(docs, labels.limit(0))).select("score").distinct().count() == 1
    assert score(docs, fit(docs.limit(0), labels)).select("score").distinct().count() == 1


def test_labels_of_held_out_documents_are_not_learned(spark):
    docs, labels = tables(spark, "quality", lambda rng, t: t.upper())
    learned = quality.fit_quality(docs, labels)
    without = quality.fit_quality(docs, labels.where(~held_out("doc_id")))
    assert learned.good == without.good and learned.bad == without.bad


def test_isotonic_curve_rises_and_stays_between_0_and_1():
    rng = np.random.default_rng(3)
    x = rng.normal(size=500)
    y = (x + rng.normal(size=500) > 0).astype(float)
    at, share = fit_isotonic(x, y, np.ones(500))
    assert (np.diff(at) > 0).all() and (np.diff(share) >= 0).all()
    assert 0 < share[0] and share[-1] < 1

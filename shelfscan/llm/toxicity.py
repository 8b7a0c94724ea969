"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios.

Each n-gram's feature is its log-count ratio: how much more often toxic texts hold it than clean
ones. A logistic regression on those features decides how far each one counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shelfscan.llm.batches import append_columns
from shelfscan.llm.training import LabelledTexts, labelled_sample, sigmoid

GRAM_SIZES = (3, 4, 5, 6)
HASH_BITS = 20
# An n-gram must stand in this many sampled texts, and only so many of the most telling are kept.
MIN_TEXTS = 5
MAX_FEATURES = 20_000
# Code points hashed at a time, so that a very long text needs little memory.
SLICE = 1 << 20


def gram_hashes(text: str | None) -> list[np.ndarray]:
    """Hashes of all n-grams of the lower-cased text, with a space before and after it."""
    padded = f" {(text or '').lower()} "
    out = []
    for start in range(0, len(padded), SLICE):
        part = padded[start:start + SLICE + GRAM_SIZES[-1] - 1]
        points = np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)
        state = points * np.uint32(0x9E3779B1)
        for size in range(2, GRAM_SIZES[-1] + 1):
            if len(points) < size:
                break
            state = (state[:-1] ^ (state[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77)
            state = state + points[size - 1:] * np.uint32(0xC2B2AE3D)
            if size in GRAM_SIZES:
                out.append((state ^ (state >> np.uint32(13))) * np.uint32(0x27D4EB2F)
                           >> np.uint32(32 - HASH_BITS))
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes that count, their weights (ratio times coefficient) and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        place = np.zeros(1 << HASH_BITS, dtype=np.int32)
        place[self.grams] = np.arange(1, len(self.grams) + 1)
        weights = np.concatenate([[0.0], self.weights])

        def score(texts: list[str | None]) -> np.ndarray:
            return sigmoid(np.array([weights[present(t, place)].sum() for t in texts],
                                    dtype=float) + self.intercept)

        return score


def present(text: str | None, place: np.ndarray) -> np.ndarray:
    """The distinct known n-grams of a text, by their number in `place` (0: not known)."""
    found = [place[h] for h in gram_hashes(text)]
    return np.unique(np.concatenate([f[f > 0] for f in found])) if found else np.empty(0, int)


def fit(sample: LabelledTexts, rounds: int = 300, ridge: float = 1e-4) -> ToxicityModel:
    """Counts n-grams per class, then fits the regression by accelerated gradient steps.

    With a class missing from the sample, every text scores the share of toxic labels.
    """
    texts = sample.texts[0] + sample.texts[1]
    sizes = {v: len(t) for v, t in sample.texts.items()}
    total = max(1, sum(sample.totals.values()))
    share = min(max(sample.totals[1] / total, 1e-3), 1 - 1e-3)
    if not min(sizes.values()):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))
    counts = np.zeros((2, 1 << HASH_BITS))
    for value in (0, 1):
        for text in sample.texts[value]:
            counts[value][np.unique(np.concatenate(gram_hashes(text) or [np.empty(0, np.uint32)]))] += 1
    ratio = np.log((counts[1] + 1) / (sizes[1] + 2)) - np.log((counts[0] + 1) / (sizes[0] + 2))
    known = np.flatnonzero(counts.sum(axis=0) >= MIN_TEXTS)
    # How far the two counts lie apart, in standard errors of the log ratio.
    error = np.sqrt(1 / (counts[0][known] + 1) + 1 / (counts[1][known] + 1))
    telling = np.argsort(-np.abs(ratio[known]) / error, kind="stable")[:MAX_FEATURES]
    grams = np.sort(known[telling])
    place = np.zeros(1 << HASH_BITS, dtype=np.int32)
    place[grams] = np.arange(1, len(grams) + 1)

    rows = [present(t, place) - 1 for t in texts]
    column = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = ratio[grams][column]
    y = np.repeat([0.0, 1.0], [sizes[0], sizes[1]])
    weight = np.where(y == 1, share / sizes[1], (1 - share) / sizes[0])
    norm = np.bincount(row, value**2, minlength=len(rows)).max() if len(row) else 1.0
    step = 4.0 / (norm + 1.0)
    beta, bias = np.zeros(len(grams)), float(np.log(share / (1 - share)))
    ahead, bias_ahead = beta, bias
    for k in range(rounds):
        p = sigmoid(np.bincount(row, value * ahead[column], minlength=len(rows)) + bias_ahead)
        miss = weight * (y - p)
        new = ahead + step * (np.bincount(column, value * miss[row], minlength=len(grams))
                              - ridge * ahead)
        new_bias = bias_ahead + step * miss.sum()
        momentum = k / (k + 3)
        ahead, bias_ahead = new + momentum * (new - beta), new_bias + momentum * (new_bias - bias)
        beta, bias = new, new_bias
    return ToxicityModel(grams, ratio[grams] * beta, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4000,
                 max_chars: int = 10_000) -> ToxicityModel:
    """Fits on a bounded sample: `rows_per_class` texts of up to `max_chars` characters each."""
    return fit(labelled_sample(docs, labels, "toxic", rows_per_class, max_chars))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   output: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Adds the probability that a text is toxic, from 0 to 1.

    Whole texts are scored. NULL and empty texts hold no n-grams and score by the intercept.
    """
    def make():
        score = model.scorer()
        return lambda texts: (score(texts),)

    return append_columns(docs, [text], f"`{output}` double", make, keep)

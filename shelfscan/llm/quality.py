"""Quality scores from two zstandard dictionaries.

One dictionary is built from texts labelled good, one from texts labelled bad. A text that looks
like the good ones compresses smaller with the good dictionary. The difference of the two
compressed sizes, divided by the text's own size, is turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from shelfscan.llm.batches import append_columns
from shelfscan.llm.training import LabelledTexts, fit_isotonic, labelled_sample

# A dictionary helps most at the start of what is compressed, so texts are compressed in blocks
# of this many bytes and every part of a long text counts.
BLOCK_BYTES = 1000
DICTIONARY_BYTES = 112_640
LEVEL = 3
# A short text tells little: the share of good labels counts like this many characters of text.
PRIOR_CHARS = 10
FOLDS = 3


def blocks(data: bytes) -> list[bytes]:
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    parts = [b for t in texts for b in blocks(t.encode("utf-8", "replace")) if len(b) >= 50]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # Too few texts to train on: zstandard also takes their plain content as a dictionary.
        return b"".join(parts)[:DICTIONARY_BYTES] or b"\n" * 8


class SizeDifference:
    """(Size with the bad dictionary - size with the good one) / size of the text."""

    def __init__(self, good: bytes, bad: bytes):
        self._compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode("utf-8", "replace")
        if not data:
            return 0.0
        good, bad = (sum(len(c.compress(b)) for b in blocks(data)) for c in self._compressors)
        return (bad - good) / len(data)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration of their size difference."""

    good: bytes
    bad: bytes
    differences: np.ndarray
    shares: np.ndarray
    prior: float

    def scorer(self):
        difference = SizeDifference(self.good, self.bad)

        def score(texts: list[str | None]) -> np.ndarray:
            size = np.array([len(t or "") for t in texts], dtype=float)
            judged = np.interp([difference(t) for t in texts], self.differences, self.shares)
            return self.prior + (judged - self.prior) * size / (size + PRIOR_CHARS)

        return score


def fit(sample: LabelledTexts) -> QualityModel:
    """Builds the dictionaries from all texts and calibrates on each text as if it were new.

    For that, every third of the texts is judged by dictionaries built from the other two. The calibration
    weighs the classes as often as they occur among all labelled rows. With fewer than three texts of a class,
    every text scores the share of good labels.
    """
    total = max(1, sum(sample.totals.values()))
    share = min(max(sample.totals[1] / total, 1e-3), 1 - 1e-3) if sample.totals[1] else 0.5
    if min(len(t) for t in sample.texts.values()) < 3:
        return QualityModel(b"\n" * 8, b"\n" * 8, np.zeros(1), np.array([share]), share)
    x, y = [], []
    for third in range(FOLDS):
        good, bad = (_dictionary([t for i, t in enumerate(sample.texts[v]) if i % FOLDS != third]) for v in (1, 0))
        difference = SizeDifference(good, bad)
        for v in (0, 1):
            new = sample.texts[v][third::FOLDS]
            x += map(difference, new)
            y += [v] * len(new)
    y = np.array(y, dtype=float)
    weight = np.where(y == 1, share / len(sample.texts[1]), (1 - share) / len(sample.texts[0]))
    return QualityModel(_dictionary(sample.texts[1]), _dictionary(sample.texts[0]),
                        *fit_isotonic(np.array(x), y, weight), share)


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 6000,
                max_chars: int = 20_000) -> QualityModel:
    """Fits on a bounded sample: `rows_per_class` texts of up to `max_chars` characters each."""
    return fit(labelled_sample(docs, labels, "quality", rows_per_class, max_chars))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  output: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Adds the probability that a text is good, from 0 to 1.

    Whole texts are scored. NULL and empty texts give nothing to judge by and score the share of
    good labels.
    """
    def make():
        score = model.scorer()
        return lambda texts: (score(texts),)

    return append_columns(docs, [text], f"`{output}` double", make, keep)

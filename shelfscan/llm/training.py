"""Bounded samples of labelled texts, and the calibration of a raw score."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_ONE_IN = 5
# Part of the step to the next pool by which a calibration curve rises within a pool.
RISE_WITHIN_POOL = 0.05


def held_out(doc_id) -> F.Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_ONE_IN == 0


@dataclass
class LabelledTexts:
    """Sampled texts per class, and how many labelled rows each class has in all."""

    texts: dict[int, list[str]]
    totals: dict[int, int]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int,
                    max_chars: int) -> LabelledTexts:
    """At most `rows_per_class` labelled texts of each class, for a fit on the driver.

    Labels of held-out documents are left out. The sample is drawn from the narrow label table
    first, so the texts are only scanned, never shuffled: the joined side has at most twice
    `rows_per_class` rows. Texts over `max_chars` characters are not learned from, which
    bounds the sample's size in bytes.
    """
    usable = (labels.where(F.col(label).isin(0, 1) & ~held_out("doc_id"))
              .select("doc_id", F.col(label).cast("int").alias("_label")))
    totals = {r["_label"]: r["count"] for r in usable.groupBy("_label").count().collect()}
    drawn = None
    for value in (0, 1):
        part = (usable.where(F.col("_label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class))
        drawn = part if drawn is None else drawn.union(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .where(F.length("text") <= max_chars)
            .select("doc_id", "text", "_label").toPandas().sort_values(["doc_id", "text"]))
    texts = {value: rows.loc[rows["_label"] == value, "text"].tolist() for value in (0, 1)}
    return LabelledTexts(texts, {value: totals.get(value, 0) for value in (0, 1)})


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def fit_isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve from `x` to the share of ones in `y`, for `np.interp`.

    Neighbouring points are pooled while their shares fall. The curve is almost level from a pool's first to its
    last point, so it rises as steeply as the classes part and still ranks all points. Half a row of each class
    is added to each pool, so no share reaches 0 or 1.
    """
    order = np.argsort(x, kind="stable")
    unit = weight.sum() / len(x)
    pools: list[tuple[float, float, float, float]] = []
    for i in order:
        ones, size, low, high = weight[i] * y[i], weight[i], x[i], x[i]
        while pools and pools[-1][0] * size >= ones * pools[-1][1]:
            before = pools.pop()
            ones, size, low = ones + before[0], size + before[1], before[2]
        pools.append((ones, size, low, high))
    ones, size, low, high = np.array(pools).T
    shares = np.maximum.accumulate((ones + unit / 2) / (size + unit))
    rise = np.diff(shares) * RISE_WITHIN_POOL
    return np.column_stack([low, high]).ravel(), np.column_stack(
        [shares - np.append(0, rise), shares + np.append(rise, 0)]).ravel()

"""Document fingerprints by winnowing.

Every run of `gram` characters is hashed. Of each `window` hashes in a row the smallest is chosen,
the rightmost one if several are equal, and its position is kept. Two texts that share
`gram + window - 1` characters or more share at least one chosen hash.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.batches import append_columns

GRAM = 20
WINDOW = 31
# Hashes looked at together, so that a very long text needs little memory.
SLICE = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


class Winnower:
    """Chooses hashes and their positions for whole texts."""

    def __init__(self, gram: int = GRAM, window: int = WINDOW):
        self.gram, self.window = gram, window
        size = SLICE + gram + window
        self._up = np.cumprod(np.r_[1, np.full(size, _STEP, np.uint64)], dtype=np.uint64)
        self._down = np.cumprod(np.r_[1, np.full(size, _BACK, np.uint64)], dtype=np.uint64)

    def _rolling(self, points: np.ndarray, gram: int) -> np.ndarray:
        """Hash of the `gram` characters from each position on, from differences of one sum."""
        total = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum(points * self._up[:len(points)], out=total[1:])
        value = (total[gram:] - total[:-gram]) * self._down[:len(total) - gram]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value >> np.uint64(32)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Chosen hashes (32 bits) and positions, in order of position.

        A text shorter than `gram` has one hash, of all of it; a NULL or empty text has none.
        """
        points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
        points = points.astype(np.uint64) + np.uint64(1)
        if not len(points):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        gram = min(self.gram, len(points))
        chosen = []
        for start in range(0, max(1, len(points) - gram - self.window + 2), SLICE):
            part = points[start:start + SLICE + gram + self.window - 2]
            hashes = self._rolling(part, gram)
            # Smallest hash first, then the rightmost position.
            late = np.uint64(0xFFFFFFFF) - np.arange(start, start + len(hashes), dtype=np.uint64)
            key, width, window = (hashes << np.uint64(32)) | late, 1, min(self.window, len(hashes))
            while width * 2 <= window:
                key, width = np.minimum(key[:-width], key[width:]), width * 2
            rest = window - width
            chosen.append(np.unique(np.minimum(key[:len(key) - rest], key[rest:])))
        key = np.unique(np.concatenate(chosen))
        hashes = (key >> np.uint64(32)).astype(np.int64)
        positions = 0xFFFFFFFF - (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
        order = np.argsort(positions)
        return hashes[order], positions[order]


def add_fingerprints(docs: DataFrame, texts: list[str], gram: int = GRAM, window: int = WINDOW,
                     keep: list[str] | None = None) -> DataFrame:
    """For each text column `t`, adds `t_hashes` and `t_positions`, two arrays of longs."""
    def make():
        winnow = Winnower(gram, window)

        def rows(*columns):
            out = []
            for column in columns:
                pairs = [winnow(t) for t in column]
                out += [[p[0] for p in pairs], [p[1] for p in pairs]]
            return tuple(out)

        return rows

    outputs = ", ".join(f"`{t}_hashes` array<long>, `{t}_positions` array<long>" for t in texts)
    return append_columns(docs, texts, outputs, make, keep)


def as_text(hashes: str) -> Column:
    """The chosen hashes in order of position, eight hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Share of the distinct hashes of either text that both hold; 1 if neither holds any."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)

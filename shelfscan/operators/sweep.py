"""Carry the last non-null value forward along an ordered key, without one task per key.

A window partitioned by the key alone would put a busy key's whole history into one task. Here
the rows are range-partitioned on (key, order), so a busy key spreads over many partitions of
about `rows_per_chunk` rows each. Each partition reports its last non-null value per key, a
window over those per-(key, partition) summaries (at most one row per partition a key touches)
yields the value carried into each partition, and the fill inside a partition is a window over
(key, partition), which is bounded by the chunk size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.session import shared_dir

DEFAULT_ROWS_PER_CHUNK = 1_000_000

_CHUNK = "_chunk"


def carry_forward(df: DataFrame, key: str, order: list[str], columns: list[str],
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Replace each of `columns` by its last non-null value at or before the row.

    Rows are ordered by `order` (ascending) within `key`; the order must be unique per key.
    """
    # The input is computed once: the row count and the range sampling both read the copy.
    shared_dir(df.sparkSession)
    base = df.checkpoint(eager=True)
    parts = max(df.sparkSession.sparkContext.defaultParallelism,
                math.ceil(base.count() / rows_per_chunk))
    ranged = (base.repartitionByRange(parts, key, *order)
              .withColumn(_CHUNK, F.spark_partition_id()))
    # Chunk ids must not change between the summary and the fill, even after a lost executor.
    ranged = ranged.checkpoint(eager=True)

    position = F.struct(*order)
    ends = ranged.groupBy(key, _CHUNK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), position)).alias(c) for c in columns])
    before = (Window.partitionBy(key).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = ends.select(key, _CHUNK, *[F.last(c, ignorenulls=True).over(before)
                                         .alias(f"_in_{c}") for c in columns])

    within = (Window.partitionBy(key, _CHUNK).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = ranged.join(carried, [key, _CHUNK], "left")
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(within), F.col(f"_in_{c}"))
              for c in columns}
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])

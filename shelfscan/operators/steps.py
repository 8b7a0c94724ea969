"""Splits timelines into steps that a task can hold, however busy a product is.

The rows of one product, day and kind form a step. A product has at most five a day, so all of its steps
fit into one task, while its rows may not. A step can be too large as well: batches without an expiry date
all expire in the same one. Such a step is cut into slices along its rows' order, and each slice counts as a
step of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.operators.fifo_kernel import NO_DAY
from shelfscan.session import delete_path, new_output_dir

STEP = ["product_code", "day_key", "sort_order", "slice"]
# The running total that belongs to each measure.
TOTALS = {"produced_qty": "rt_produced", "ordered_qty": "rt_ordered",
          "potential_waste_qty": "rt_potential_waste"}

# Rows of a step from which on it is cut into slices of about that size.
ROWS_PER_SLICE = 1_000_000


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written_here: ContextVar[list[str] | None] = ContextVar("written_here", default=None)


@contextmanager
def removing_timelines(spark: SparkSession) -> Iterator[None]:
    """Removes, at the end of the block, the rows that `written` stored within it.

    Shuffle files go as soon as their query has finished. For jobs that store or count their results within
    the block, and so don't read those rows again.
    """
    folders: list[str] = []
    outer = _written_here.set(folders)
    kept = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        _written_here.reset(outer)
        if kept is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, kept)
        for folder in folders:
            delete_path(spark, folder)


def bucket_of(buckets: int, *keys: str) -> Column:
    """The number of the bucket that a row belongs to in tables stored in buckets of `keys`."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def gathered(rows: DataFrame) -> DataFrame:
    """The rows brought together by their `bucket`, so that storing them makes few files.

    A task that holds rows of every bucket would write a file for each. Large buckets are spread over tasks.
    """
    return rows.hint("rebalance", "bucket")


def keyed_rows(ledger: DataFrame) -> DataFrame:
    """The ledger with the key of each row's step, uncut; rows without product code are left out."""
    if "slice" in ledger.columns:
        return ledger
    return ledger.where(F.col("product_code").isNotNull()).select(
        "*", F.coalesce(F.unix_date("transaction_date"), F.lit(NO_DAY)).alias("day_key"),
        F.lit(0).alias("slice"))


def stored_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger's `keyed_rows`, stored so that several computations can start from them."""
    return written(keyed_rows(ledger))


def sliced_rows(ledger: DataFrame) -> DataFrame:
    """As `keyed_rows`, with large steps cut into slices by reference number.

    The rows are written to the shared folder, as their slices must not change between two reads. Rows
    with the same reference number stay together.
    """
    return by_size(ledger, lambda rows: rows)


def by_size(ledger: DataFrame, compute: Callable[[DataFrame], DataFrame],
            compute_busy: Callable[[DataFrame], DataFrame] | None = None, buckets: int | None = None) -> DataFrame:
    """`compute` on the `sliced_rows` of most products and on those of the busy ones, put together.

    A product of up to ROWS_PER_SLICE rows fits into a task. Such products come partitioned by product code,
    which serves every group, window and join by step that follows: their rows move only once. The rows of
    busy products are spread over tasks, and may get a computation of their own.

    If the result is to be stored in `buckets` of products, a task gets whole products of neighbouring buckets,
    and so writes few files. A `stored_ledger` is not stored again.
    """
    rows = ledger if "slice" in ledger.columns else stored_ledger(ledger)
    busy = [r["product_code"] for r in rows.groupBy("product_code").count().where(
        F.col("count") > ROWS_PER_SLICE).collect()]

    def by_product(some: DataFrame) -> DataFrame:
        if buckets is None:
            return some.repartition("product_code")
        return some.repartitionByRange(bucket_of(buckets, "product_code"), "product_code")

    if not busy:
        return compute(by_product(rows))
    is_busy = F.col("product_code").isin(busy)
    return compute(by_product(rows.where(~is_busy))).unionByName(
        (compute_busy or compute)(_cut_large_steps(rows.where(is_busy))))


def _cut_large_steps(rows: DataFrame) -> DataFrame:
    step = STEP[:-1]
    large = rows.groupBy(*step).agg(F.count("*").alias("size")).where(F.col("size") > ROWS_PER_SLICE)
    size = large.agg(F.sum("size")).first()[0]
    if size is None:
        return rows
    slices = -(-size // ROWS_PER_SLICE) + 1
    cut = (rows.join(large, step, "left_semi").repartitionByRange(slices, *step, "reference_number")
           .withColumn("slice", F.spark_partition_id()))
    return written(rows.join(large, step, "left_anti").unionByName(cut))


def written(rows: DataFrame) -> DataFrame:
    """The rows read back from Parquet, which takes far less time and space than a checkpoint."""
    folder = new_output_dir(rows.sparkSession, "timeline")
    if (folders := _written_here.get()) is not None:
        folders.append(folder)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def in_order() -> Window:
    """A product's steps, from first to last."""
    return Window.partitionBy("product_code").orderBy(*STEP[1:])


def so_far() -> Window:
    return in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def within_step(ties: bool = True) -> Window:
    """The rows of a step up to the current one, by reference number.

    Rows with equal references count together, or with `ties=False` one by one, the smaller measure first.
    """
    window = Window.partitionBy(*STEP)
    if ties:
        return window.orderBy("reference_number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return window.orderBy("reference_number", sum((F.col(c) for c in TOTALS), F.lit(0))).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def running_total(rows: DataFrame, measure: str, output: str, ties: bool = True) -> DataFrame:
    """Adds the sum of `measure` over a product's `sliced_rows` up to each row."""
    sums = rows.groupBy(*STEP).agg(F.sum(measure).alias("own"))
    before = sums.select(*STEP, (F.sum("own").over(so_far()) - F.col("own")).alias("before"))
    return rows.join(before, STEP).withColumn(
        output, F.col("before") + F.sum(measure).over(within_step(ties))).drop("before")

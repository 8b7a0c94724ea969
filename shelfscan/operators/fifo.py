"""Exact FIFO stock projection (question 3): sold, missed, wasted and left per event.

Waste causes missed sales and missed sales cause waste, so the two are solved together. The
least solution of the two bound equations is a two-sided reflection of stock between 0 and the
units still alive, computed in one ordered pass per product (see `fifo_kernel`).

Physical plan: most products fit into a task. Their rows are shuffled once, sorted within their
product and scanned by numpy in Arrow batches. For busy products, rows of one product, day and kind
form a step, of which a product has at most five a day, and only the steps are scanned. Each row's
own values follow from the state before its step and the running sums within it, so no task ever
holds the rows of a busy product. Steps that are too large themselves are cut into slices (see `steps`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.operators import fifo_kernel
from shelfscan.operators.ledger import fifo_ledger, fifo_ledger_of_movements
from shelfscan.operators.steps import STEP, TOTALS, by_size, keyed_rows, within_step
from shelfscan.session import ship_package
from shelfscan.sources.tables import Inputs

PRODUCTION_ROW, ORDER_ROW, EXPIRY_ROWS = 1, 2, (3, 4)

FIFO_COLUMNS = ["product_code", "reference_number", "sort_order", "transaction_date",
                "produced_qty", "ordered_qty", "potential_waste_qty", "sold_qty",
                "missed_sales_qty", "waste_qty", "rt_produced", "rt_ordered",
                "rt_potential_waste", "rt_sold", "rt_missed_sales", "rt_waste", "stock"]

FIFO_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("reference_number", T.StringType()),
    T.StructField("sort_order", T.IntegerType()),
    T.StructField("transaction_date", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in FIFO_COLUMNS[4:]],
])

_KERNEL_COLUMNS = [*FIFO_COLUMNS[:3], *FIFO_COLUMNS[4:], "day_key", "slice", "ledger_rows"]
_KERNEL_SCHEMA = T.StructType([*FIFO_SCHEMA.fields[:3], *FIFO_SCHEMA.fields[4:],
                               T.StructField("day_key", T.IntegerType()), T.StructField("slice", T.IntegerType()),
                               T.StructField("ledger_rows", T.LongType())])


def _solve_steps(keyed: DataFrame) -> DataFrame:
    """One projected row per step; its cumulative values are those at the step's end."""
    ship_package(keyed.sparkSession)
    columns = list(_KERNEL_COLUMNS)
    steps = (keyed.groupBy(*STEP).agg(*[F.sum(c).alias(c) for c in TOTALS], F.count("*").alias("ledger_rows"))
             .withColumn("reference_number", F.lpad(F.col("slice").cast("string"), 10, "0")))
    return (steps.repartition("product_code").sortWithinPartitions(*STEP)
            .mapInPandas(lambda it: fifo_kernel.scan_partition(it, columns), _KERNEL_SCHEMA))


def project_steps(ledger: DataFrame) -> DataFrame:
    """The projection with one row for all rows of a product, day and kind, counted in `ledger_rows`.

    Totals by product, day or month follow from these rows as well, and are much faster to read from them.
    """
    return _solve_steps(keyed_rows(ledger)).withColumn("transaction_date", _day()).select(*FIFO_COLUMNS, "ledger_rows")


def project_ledger(ledger: DataFrame, keep: tuple[str, ...] = (), buckets: int | None = None) -> DataFrame:
    """Exact FIFO projection of a three-measure ledger (columns of `fifo_ledger`).

    Rows without a product code belong to no timeline and are left out. `keep` names further columns of the
    ledger to carry along. `buckets` is for results that are stored in buckets of products (see `by_size`).
    """
    return by_size(ledger, lambda rows: _scan_rows(rows, keep), lambda rows: _project_by_steps(rows, keep), buckets)


def project_movements(rows: DataFrame) -> DataFrame:
    """The projection of distinct usable rows from `ledger.with_expiry`, partitioned by whole products.

    No row moves between tasks, so each product must fit into one.
    """
    return _scan_rows(keyed_rows(fifo_ledger_of_movements(rows)), ())


def _scan_rows(keyed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The projection of products that fit into a task: their rows are sorted and scanned as they are."""
    ship_package(keyed.sparkSession)
    columns = [*_KERNEL_COLUMNS[:-2], *keep]
    schema = T.StructType([*_KERNEL_SCHEMA.fields[:-2], *[keyed.schema[c] for c in keep]])
    measure = sum((F.col(c) for c in TOTALS), F.lit(0))
    return (keyed.select("product_code", "day_key", "sort_order", "reference_number", *TOTALS, *keep)
            .sortWithinPartitions("product_code", "day_key", "sort_order", "reference_number", measure)
            .mapInPandas(lambda it: fifo_kernel.scan_partition(it, columns), schema)
            .withColumn("transaction_date", _day()).select(*FIFO_COLUMNS, *keep))


def _day() -> Column:
    return F.when(F.col("day_key") < fifo_kernel.NO_DAY, F.date_from_unix_date("day_key"))


def _project_by_steps(keyed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The projection of busy products: only their steps are scanned, and rows get their values from them."""
    # The scan leaves a product's first change NULL; everything starts from 0 there.
    solved = _solve_steps(keyed).select(
        *STEP, F.col("missed_sales_qty").isNull().alias("is_first"),
        *[(F.col(total) - F.col(c)).alias(f"from_{c}") for c, total in TOTALS.items()],
        F.coalesce(F.col("rt_missed_sales") - F.col("missed_sales_qty"), F.lit(0)).alias("from_missed"),
        F.coalesce(F.col("rt_waste") - F.col("waste_qty"), F.lit(0)).alias("from_waste"))
    rows = keyed.join(solved, STEP)
    for measure, total in TOTALS.items():
        rows = rows.withColumn(total, F.col(f"from_{measure}") + F.sum(measure).over(within_step()))
    # Within a step of orders only missed sales can grow, within one of expiries only waste.
    missed = F.when(F.col("sort_order") == ORDER_ROW, F.greatest(
        "from_missed", F.col("rt_ordered") + F.col("from_waste") - F.col("rt_produced")))
    waste = F.when(F.col("sort_order").isin(*EXPIRY_ROWS), F.greatest(
        "from_waste", F.col("rt_potential_waste") + F.col("from_missed") - F.col("rt_ordered")))
    rows = (rows.withColumn("rt_missed_sales", F.coalesce(missed, "from_missed"))
            .withColumn("rt_waste", F.coalesce(waste, "from_waste")))
    row_order = Window.partitionBy(*STEP).orderBy("reference_number", sum((F.col(c) for c in TOTALS), F.lit(0)))
    for total, start, change in (("rt_missed_sales", "from_missed", "missed_sales_qty"),
                                 ("rt_waste", "from_waste", "waste_qty")):
        before = F.coalesce(F.lag(total).over(row_order), F.when(~F.col("is_first"), F.col(start)))
        rows = rows.withColumn(change, F.col(total) - before)
    return (rows.withColumn("sold_qty", F.col("ordered_qty") - F.col("missed_sales_qty"))
            .withColumn("rt_sold", F.col("rt_ordered") - F.col("rt_missed_sales"))
            .withColumn("stock", F.col("rt_produced") - F.col("rt_sold") - F.col("rt_waste"))
            .select(*FIFO_COLUMNS, *keep))


def fifo_stock_projection(inputs: Inputs, usable: bool = False, buckets: int | None = None) -> DataFrame:
    """Per product and event: units sold, missed, wasted and left under FIFO with expiry.

    Exact least solution, no round cap. Cumulative values are shared by rows tied on
    (day, sort_order, reference); per-row changes are NULL on a product's first row, and
    among tied rows the one with the smaller measure takes the change.
    """
    return project_ledger(fifo_ledger(inputs, usable), buckets=buckets)

"""Reports over the FIFO projection: totals, daily and monthly positions, stock-outs, waste.

Most reports reduce the projection with grouped aggregates (partial aggregation before the
shuffle), picking a product's or day's last row with `max_by` over the timeline key rather
than with a per-product window, so a busy product is never processed by a single task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.expressions import WASTE_PREFIX
from shelfscan.operators.steps import STEP, by_size, in_order, keyed_rows, so_far

# The balance laws that `projection_invariants` checks.
FLAGS = ["stock_never_negative", "balance_holds", "totals_never_fall", "misses_only_on_orders",
         "waste_only_on_expiry"]

TOTALS_COLUMNS = ["product_code", "ledger_rows", "produced_qty", "ordered_qty", "sold_qty",
                  "missed_sales_qty", "waste_qty", "final_stock"]


def order_key() -> Column:
    """A sortable struct for the timeline order: undated rows last, then sort_order, reference."""
    return F.struct(F.col("transaction_date").isNull().alias("undated"),
                    F.col("transaction_date").alias("d"), F.col("sort_order").alias("s"),
                    F.col("reference_number").alias("r"))


def row_amounts(proj: DataFrame) -> DataFrame:
    """Per-row missed, waste and sold amounts; on a product's first row the changes are NULL,
    so the cumulative values (the change from 0) stand in."""
    first = F.col("missed_sales_qty").isNull()
    missed = F.when(first, F.col("rt_missed_sales")).otherwise(F.col("missed_sales_qty"))
    waste = F.when(first, F.col("rt_waste")).otherwise(F.col("waste_qty"))
    return proj.select("*", missed.alias("missed_amt"), waste.alias("waste_amt"),
                       (F.col("ordered_qty") - missed).alias("sold_amt"))


def product_totals(proj: DataFrame) -> DataFrame:
    """One row per product: ledger rows, and the cumulative values of its last row.

    `proj` is a projection of rows or of steps (`fifo.project_steps`), as for all reports by day or
    product.
    """
    rows = F.sum("ledger_rows") if "ledger_rows" in proj.columns else F.count("*")
    last = F.max_by(F.struct("rt_produced", "rt_ordered", "rt_sold", "rt_missed_sales",
                             "rt_waste", "stock"), order_key())
    agg = proj.groupBy("product_code").agg(rows.alias("ledger_rows"), last.alias("l"))
    return agg.select("product_code", "ledger_rows",
                      F.col("l.rt_produced").alias("produced_qty"),
                      F.col("l.rt_ordered").alias("ordered_qty"),
                      F.col("l.rt_sold").alias("sold_qty"),
                      F.col("l.rt_missed_sales").alias("missed_sales_qty"),
                      F.col("l.rt_waste").alias("waste_qty"),
                      F.col("l.stock").alias("final_stock"))


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top n rows by `order` with a 1-based rank (a global top-k: per-partition then merge)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)  # at most n rows reach this single-partition window
    return top.select(F.row_number().over(w).alias("rank"), *df.columns)


def top_waste_products(totals: DataFrame, n: int = 20) -> DataFrame:
    """The n products wasting the most units, with their waste rate."""
    df = totals.select("product_code", "produced_qty", "waste_qty",
                       F.when(F.col("produced_qty") != 0,
                              F.col("waste_qty").cast("double") / F.col("produced_qty"))
                       .alias("waste_rate"))
    return _ranked(df, [F.col("waste_qty").desc(), F.col("product_code").asc()], n)


def worst_fill_rate_products(totals: DataFrame, n: int = 20) -> DataFrame:
    """The n products with the lowest share of ordered units sold."""
    df = totals.where(F.col("ordered_qty") > 0).select(
        "product_code", "ordered_qty", "sold_qty",
        (F.col("sold_qty").cast("double") / F.col("ordered_qty")).alias("fill_rate"))
    return _ranked(df, [F.col("fill_rate").asc(), F.col("product_code").asc()], n)


def daily_stock_position(proj: DataFrame) -> DataFrame:
    """Per product and dated day: units in and out, and stock after the day's last row."""
    df = row_amounts(proj).where(F.col("transaction_date").isNotNull())
    last = F.max_by(F.col("stock"), F.struct("sort_order", "reference_number"))
    return df.groupBy("product_code", "transaction_date").agg(
        F.sum("produced_qty").alias("produced_qty"), F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("sold_amt").alias("sold_qty"), F.sum("missed_amt").alias("missed_sales_qty"),
        F.sum("waste_amt").alias("waste_qty"), last.alias("closing_stock"))


def monthly_product_summary(proj: DataFrame) -> DataFrame:
    """Per product and calendar month: units produced, ordered, sold, missed and wasted."""
    df = row_amounts(proj).where(F.col("transaction_date").isNotNull())
    return df.groupBy("product_code", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum("produced_qty").alias("produced_qty"), F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("sold_amt").alias("sold_qty"), F.sum("missed_amt").alias("missed_sales_qty"),
        F.sum("waste_amt").alias("waste_qty"))


def daily_network_totals(proj: DataFrame) -> DataFrame:
    """Per day, totals over all products, and stock held across the network at day end.

    Closing stock carries each product's last known stock forward: per product and day the
    change in closing stock is summed per day and accumulated over days, so no product's
    history is joined against every day.
    """
    daily = daily_stock_position(proj)
    by_day = Window.partitionBy("product_code").orderBy("transaction_date")
    change = daily.select("*", (F.col("closing_stock")
                                - F.coalesce(F.lag("closing_stock").over(by_day), F.lit(0)))
                          .alias("stock_change"))
    per_day = change.groupBy("transaction_date").agg(
        F.count("*").alias("active_products"), F.sum("produced_qty").alias("produced_qty"),
        F.sum("ordered_qty").alias("ordered_qty"), F.sum("sold_qty").alias("sold_qty"),
        F.sum("missed_sales_qty").alias("missed_sales_qty"),
        F.sum("waste_qty").alias("waste_qty"), F.sum("stock_change").alias("stock_change"))
    # one row per calendar day with movements: a small single-partition running sum
    over_days = Window.orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("transaction_date", "active_products", "produced_qty", "ordered_qty",
                          "sold_qty", "missed_sales_qty", "waste_qty",
                          F.sum("stock_change").over(over_days).alias("closing_stock"))


def first_stockout_date(proj: DataFrame) -> DataFrame:
    """Per product, the first day an order goes partly or wholly unfilled."""
    df = row_amounts(proj)
    per_product = df.groupBy("product_code").agg(
        F.min(F.when(F.col("missed_amt") > 0, order_key())).alias("first_miss"),
        F.max_by(F.col("rt_missed_sales"), order_key()).alias("total_missed"))
    day_missed = df.groupBy("product_code", "transaction_date").agg(
        F.sum("missed_amt").alias("missed_that_day"))
    first = per_product.select("product_code", F.col("first_miss.d").alias("first_missed_date"),
                               "total_missed")
    joined = first.join(day_missed, (first["product_code"] == day_missed["product_code"])
                        & (first["first_missed_date"] == day_missed["transaction_date"]), "left")
    return joined.select(first["product_code"], "first_missed_date", "missed_that_day",
                         "total_missed")


def stockout_periods(proj: DataFrame) -> DataFrame:
    """Per product, each maximal run of consecutive rows with no stock, and sales missed in it.

    Gaps and islands over steps of one product, day and kind. Stock only rises within a step of
    receipts and only falls within others, so the rows without stock stand together, at the beginning or
    at the end of the step.
    """
    empty = F.col("stock") == 0
    steps = keyed_rows(row_amounts(proj)).groupBy(*STEP, "transaction_date").agg(
        F.count("*").alias("all_rows"), F.count(F.when(empty, 1)).alias("rows"),
        F.sum(F.when(empty, F.col("missed_amt"))).alias("missed"))
    partly, receipts = F.col("rows") < F.col("all_rows"), F.col("sort_order") < 2
    steps = steps.select("*", ((F.col("rows") > 0) & ~(partly & receipts)).alias("ends_empty"))
    goes_on = F.coalesce(F.lag("ends_empty").over(in_order()), F.lit(False)) & ~(partly & ~receipts)
    steps = steps.select("*", ((F.col("rows") > 0) & ~goes_on).cast("int").alias("begins"))
    runs = steps.select("*", F.sum("begins").over(so_far()).alias("run_number")).where("rows > 0")
    key = F.struct("day_key", "sort_order")
    return runs.groupBy("product_code", "run_number").agg(
        F.min_by("transaction_date", key).alias("start_date"), F.max_by("transaction_date", key).alias("end_date"),
        F.sum("rows").alias("rows"), F.sum("missed").alias("missed_sales_qty")).select(
        "product_code", F.col("run_number").cast("int"), "start_date", "end_date", "rows", "missed_sales_qty")


def stock_as_of_date(proj: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product, stock and cumulative sold, missed and wasted after its last row on or
    before `as_of`."""
    df = proj.where(F.col("transaction_date") <= F.lit(as_of))
    last = F.max_by(F.struct("transaction_date", "stock", "rt_sold", "rt_missed_sales",
                             "rt_waste"), order_key())
    return df.groupBy("product_code").agg(last.alias("l")).select(
        "product_code", F.col("l.transaction_date").alias("last_date"),
        F.col("l.stock").alias("stock"), F.col("l.rt_sold").alias("rt_sold"),
        F.col("l.rt_missed_sales").alias("rt_missed_sales"), F.col("l.rt_waste").alias("rt_waste"))


def upcoming_stockouts(proj: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """Products missing sales in (as_of, as_of + horizon], with the first such day."""
    df = row_amounts(proj)
    end = F.date_add(F.lit(as_of), horizon_days)
    in_span = (F.col("transaction_date") > F.lit(as_of)) & (F.col("transaction_date") <= end)
    agg = df.groupBy("product_code").agg(
        F.min(F.when(in_span & (F.col("missed_amt") > 0), F.col("transaction_date")))
        .alias("first_missed_date"),
        F.sum(F.when(in_span, F.col("missed_amt"))).alias("missed_in_horizon"),
        F.max_by(F.when(F.col("transaction_date") <= F.lit(as_of), F.col("stock")),
                 F.when(F.col("transaction_date") <= F.lit(as_of), order_key()))
        .alias("stock_at_as_of"))
    return agg.where(F.col("first_missed_date").isNotNull()).select(
        "product_code", "first_missed_date", "missed_in_horizon",
        F.coalesce(F.col("stock_at_as_of"), F.lit(0).cast("long")).alias("stock_at_as_of"))


def waste_by_batch(proj: DataFrame) -> DataFrame:
    """Per expiring batch or production run with unsold units, the units wasted."""
    df = row_amounts(proj).where(F.col("sort_order").isin(3, 4) & (F.col("waste_amt") > 0))
    return df.select(
        "product_code",
        F.when(F.col("reference_number").startswith(WASTE_PREFIX),
               F.expr(f"substring(reference_number, {len(WASTE_PREFIX) + 1})"))
        .otherwise(F.col("reference_number")).alias("batch_reference"),
        F.when(F.col("sort_order") == 3, F.lit("stock")).otherwise(F.lit("production"))
        .alias("source"),
        F.col("transaction_date").alias("expiration_date"), "potential_waste_qty",
        F.col("waste_amt").alias("waste_qty"))


def upcoming_waste(proj: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """Batches expiring with unsold units in (as_of, as_of + horizon]."""
    end = F.date_add(F.lit(as_of), horizon_days)
    return waste_by_batch(proj).where((F.col("expiration_date") > F.lit(as_of))
                                      & (F.col("expiration_date") <= end))


def order_fill_status(proj: DataFrame) -> DataFrame:
    """Per customer order line: delivered and missed units, and filled/partial/missed."""
    df = row_amounts(proj).where(F.col("sort_order") == 2)
    status = (F.when(F.col("missed_amt") == 0, F.lit("filled"))
              .when((F.col("missed_amt") == F.col("ordered_qty")) & (F.col("ordered_qty") > 0),
                    F.lit("missed"))
              .otherwise(F.lit("partial")))
    return df.select("product_code", F.col("reference_number").alias("customer_order_number"),
                     F.col("transaction_date").alias("delivery_date"), "ordered_qty",
                     F.col("sold_amt").alias("sold_qty"), F.col("missed_amt").alias("missed_qty"),
                     status.alias("status"))


def product_stock_report(proj: DataFrame, product_code: str) -> DataFrame:
    """One product's rows of a projection, in timeline order.

    The projection's scan is opaque to the optimizer, so to read only one product's rows, give
    it `Inputs.for_product(code)` as jobs.product_stock_report does.
    """
    return (proj.where(F.col("product_code") == F.lit(product_code))
            .orderBy(F.col("transaction_date").asc_nulls_last(), "sort_order",
                     "reference_number"))


def longest_timelines(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The n products with the most ledger rows and their share of all rows."""
    counts = ledger.groupBy("product_code").agg(
        F.count("*").alias("ledger_rows"),
        F.count(F.when(F.col("sort_order") == 2, 1)).alias("order_rows"))
    total = ledger.agg(F.count("*").alias("total"))
    top = _ranked(counts, [F.col("ledger_rows").desc(), F.col("product_code").asc()], n)
    return top.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int"), "product_code", "ledger_rows", "order_rows",
        (F.col("ledger_rows") / F.col("total")).alias("share"))


def daily_demand_supply(ledger: DataFrame) -> DataFrame:
    """Per product and day: units received, ordered and due to expire (NULL day grouped)."""
    return ledger.groupBy("product_code", "transaction_date").agg(
        F.sum("produced_qty").alias("produced_qty"), F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("potential_waste_qty").alias("potential_waste_qty"),
        F.count(F.when(F.col("sort_order") == 2, 1)).alias("order_lines"),
        F.count(F.when(F.col("sort_order").isin(3, 4), 1)).alias("batches_expiring"))


def demand_supply_gap_by_product(availability: DataFrame) -> DataFrame:
    """Per product: units received against units ordered over the whole horizon."""
    receipt = F.col("sort_order") == 0
    order = F.col("sort_order") == 1
    agg = availability.groupBy("product_code").agg(
        F.coalesce(F.sum(F.when(receipt, F.col("qty"))), F.lit(0)).alias("received_qty"),
        F.coalesce(F.sum(F.when(order, -F.col("qty"))), F.lit(0)).alias("ordered_qty"),
        F.count(F.when(order, 1)).alias("order_lines"),
        F.count(F.when(receipt, 1)).alias("receipt_lines"))
    return agg.select("product_code", "received_qty", "ordered_qty",
                      (F.col("received_qty") - F.col("ordered_qty")).alias("net_qty"),
                      "order_lines", "receipt_lines")


def projection_invariants(proj: DataFrame) -> DataFrame:
    """Per product, whether each balance law holds on all its rows.

    Totals are compared from row to row within a step, and from step to step by their smallest and
    largest values, so no window holds all rows of a busy product.
    """
    return by_size(proj, _laws)


def _laws(rows: DataFrame) -> DataFrame:
    totals = ["rt_produced", "rt_ordered", "rt_potential_waste", "rt_sold", "rt_missed_sales", "rt_waste"]
    row_order = Window.partitionBy(*STEP).orderBy(
        "reference_number", F.col("produced_qty") + F.col("ordered_qty") + F.col("potential_waste_qty"))

    def holds(law: Column, unknown: bool) -> Column:
        return F.bool_and(F.coalesce(law, F.lit(unknown)))

    rows = rows.select("*", reduce(and_, [
        F.coalesce(F.col(c) >= F.lag(c).over(row_order), F.lit(True)) for c in totals]).alias("rising"))
    steps = rows.groupBy(*STEP).agg(
        F.count("*").alias("rows"), holds(F.col("stock") >= 0, False).alias("stock_never_negative"),
        holds(F.col("rt_produced") == F.col("rt_sold") + F.col("rt_waste") + F.col("stock"), False).alias("balance_holds"),
        F.bool_and("rising").alias("rising"),
        holds(~(F.col("missed_sales_qty") > 0) | (F.col("sort_order") == 2), True).alias("misses_only_on_orders"),
        holds(~(F.col("waste_qty") > 0) | F.col("sort_order").isin(3, 4), True).alias("waste_only_on_expiry"),
        *[F.min(c).alias(f"low_{c}") for c in totals], *[F.max(c).alias(f"high_{c}") for c in totals])
    above = reduce(and_, [F.coalesce(F.col(f"low_{c}") >= F.lag(f"high_{c}").over(in_order()), F.lit(True)) for c in totals])
    steps = steps.select("*", (F.col("rising") & above).alias("totals_never_fall"))
    return steps.groupBy("product_code").agg(F.sum("rows").alias("rows"), *[F.bool_and(f).alias(f) for f in FLAGS])


class InvariantViolation(RuntimeError):
    """Raised when a projection breaks a balance law; nothing should be published."""


def assert_invariants(checks: DataFrame) -> None:
    """Fail when any product has a false flag (one aggregate row reaches the driver)."""
    bad = checks.agg(*[F.count(F.when(~F.col(f), 1)).alias(f) for f in FLAGS]).first()
    failed = {f: bad[f] for f in FLAGS if bad[f]}
    if failed:
        raise InvariantViolation(f"projection breaks its balance laws: {failed}")

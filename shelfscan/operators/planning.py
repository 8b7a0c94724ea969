"""Planning reports that look ahead: what can still be promised, when back orders arrive, what will go bad.

All of them work on the steps of a timeline (see `steps`), so a window over a product holds a few rows a
day at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscan.functions.expressions import WASTE_PREFIX
from shelfscan.operators import products_kernel
from shelfscan.operators.fifo import EXPIRY_ROWS, ORDER_ROW, project_ledger, project_steps
from shelfscan.operators.fifo_kernel import NO_DAY
from shelfscan.operators.reports import row_amounts, stock_as_of_date
from shelfscan.operators.steps import STEP, TOTALS, by_size, in_order, running_total, so_far, within_step
from shelfscan.session import ship_package


def available_to_promise(projection: DataFrame) -> DataFrame:
    """Per product and day, the units of a new order that would take none from existing ones.

    A unit sold that day is missing from the stock until it would have been wasted anyway. So the order may
    be as large as, on every day from then on, the stock plus what is wasted in the meantime. That is the
    smallest of all later values of produced less sold units, less what had been wasted before the day.
    """
    unsold = F.col("rt_produced") - F.col("rt_sold")
    days = row_amounts(projection).where(F.col("transaction_date").isNotNull()).groupBy(
        "product_code", "transaction_date").agg(
        F.max_by(unsold, F.struct("sort_order", "reference_number")).alias("unsold"),
        (F.max("rt_waste") - F.sum("waste_amt")).alias("wasted_before"))
    onwards = (Window.partitionBy("product_code").orderBy("transaction_date")
               .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return days.select("product_code", "transaction_date",
                       (F.min("unsold").over(onwards) - F.col("wasted_before")).alias("available_qty"))


def _deliveries(rows: DataFrame) -> DataFrame:
    """Per step, the units ordered and delivered by its end if unmet units wait for later supply.

    No unit is wasted while any order waits, so waste is the largest excess of expired over ordered units
    so far, and deliveries are limited by orders and by what was produced and not wasted.
    """
    steps = rows.groupBy(*STEP).agg(*[F.sum(c).alias(c) for c in TOTALS])
    steps = steps.select(*STEP, "ordered_qty", *[F.sum(c).over(so_far()).alias(t) for c, t in TOTALS.items()])
    wasted = F.greatest(F.lit(0), F.max(F.col("rt_potential_waste") - F.col("rt_ordered")).over(so_far()))
    steps = steps.withColumn("wasted", wasted)
    usable = F.col("rt_produced") - F.coalesce(F.lag("wasted").over(in_order()), F.lit(0))
    return steps.select(*STEP, "ordered_qty", "rt_ordered", F.least("rt_ordered", usable).alias("delivered"))


def backorder_delivery_dates(ledger: DataFrame) -> DataFrame:
    """Per customer order line, when it would be complete if unmet units waited instead of being lost.

    Orders and deliveries are two rows of marks on one line of units. Between two neighbouring marks all
    units were ordered on one day and are delivered on one day, so each day's orders get the short list of
    days on which they are delivered, and each line finds its own in it. That serves busy products; in others,
    the lines are followed in order.
    """
    return by_size(ledger, _completed_in_order, _completed_lines)


def _completed_in_order(rows: DataFrame) -> DataFrame:
    """The lines of products that fit into a task: their rows are sorted once and followed in numpy."""
    ship_package(rows.sparkSession)
    schema = T.StructType([
        T.StructField("product_code", T.StringType()), T.StructField("customer_order_number", T.StringType()),
        T.StructField("delivery_date", T.DateType()), *[
            T.StructField(c, T.LongType()) for c in ("ordered_qty", "on_time_qty", "delivered_qty")],
        T.StructField("completed_date", T.DateType()), T.StructField("days_late", T.IntegerType())])
    arrow = to_arrow_schema(schema)
    measure = sum((F.col(c) for c in TOTALS), F.lit(0))
    return (rows.where(F.col("day_key") < NO_DAY).select("product_code", "day_key", "sort_order", "reference_number", *TOTALS)
            .sortWithinPartitions("product_code", "day_key", "sort_order", "reference_number", measure)
            .mapInArrow(lambda batches: products_kernel.completed_orders(batches, arrow), schema))


def _completed_lines(rows: DataFrame) -> DataFrame:
    steps = _deliveries(rows).where(F.col("day_key") < NO_DAY)
    days = steps.groupBy("product_code", "day_key").agg(
        F.max("rt_ordered").alias("ordered"), F.max("delivered").alias("delivered"))
    marks = F.explode(F.array(
        F.struct(F.col("ordered").alias("unit"), F.col("day_key").alias("order_day"), F.lit(None).cast("int").alias("day")),
        F.struct(F.col("delivered").alias("unit"), F.lit(None).cast("int").alias("order_day"), F.col("day_key").alias("day"))))
    marks = days.select("product_code", marks.alias("m")).groupBy("product_code", F.col("m.unit").alias("unit")).agg(
        F.min("m.order_day").alias("order_day"), F.min("m.day").alias("day"))
    onwards = (Window.partitionBy("product_code").orderBy("unit")
               .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    between = marks.select("product_code", "unit", *[
        F.first(c, ignorenulls=True).over(onwards).alias(c) for c in ("order_day", "day")])
    lists = between.where(F.col("day").isNotNull()).groupBy("product_code", F.col("order_day").alias("day_key")).agg(
        F.sort_array(F.collect_list(F.struct("unit", "day"))).alias("deliveries"))
    in_the_end = F.max("delivered").over(Window.partitionBy("product_code")).alias("in_the_end")
    days = days.select("product_code", "day_key", F.col("delivered").alias("by_day"), in_the_end).join(
        lists, ["product_code", "day_key"], "left")

    before = steps.where(F.col("sort_order") == ORDER_ROW).select(
        *STEP, (F.col("rt_ordered") - F.col("ordered_qty")).alias("before"))
    lines = rows.where(F.col("sort_order") == ORDER_ROW).join(before, STEP).withColumn(
        "last_unit", F.col("before") + F.sum("ordered_qty").over(within_step(ties=False)))
    lines = lines.join(days, ["product_code", "day_key"])

    def part(delivered: str) -> Column:
        return F.greatest(F.lit(0), F.least("ordered_qty", F.col(delivered) - F.col("last_unit") + F.col("ordered_qty")))

    found = F.try_element_at(F.filter("deliveries", lambda d: d["unit"] >= F.col("last_unit")), F.lit(1))["day"]
    complete = F.when(F.col("ordered_qty") == 0, F.col("day_key")).otherwise(found)
    return lines.select(
        "product_code", F.col("reference_number").alias("customer_order_number"),
        F.col("transaction_date").alias("delivery_date"), "ordered_qty", part("by_day").alias("on_time_qty"),
        part("in_the_end").alias("delivered_qty"), F.date_from_unix_date(complete).alias("completed_date"),
        (complete - F.col("day_key")).alias("days_late"))


def batch_waste_risk(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Per batch on hand at the end of `as_of`: days left, units on hand and units that will be wasted.

    `ledger` is a `fifo_ledger` with `received_date`. Batches are used up in the order in which they expire,
    so the units that are gone by then are the first of all that had been received.
    """
    day = F.lit(as_of)
    gone = stock_as_of_date(project_steps(ledger), as_of).select(
        "product_code", (F.col("rt_sold") + F.col("rt_waste")).alias("gone"))
    expiries = row_amounts(project_ledger(ledger, keep=("received_date",))).where(
        F.col("sort_order").isin(*EXPIRY_ROWS) & (F.col("received_date") <= day))
    units = by_size(expiries, lambda rows: running_total(rows, "potential_waste_qty", "last_unit", ties=False)).join(gone, "product_code")
    on_hand = F.greatest(F.lit(0), F.least("potential_waste_qty", F.col("last_unit") - F.col("gone")))
    return units.withColumn("on_hand_qty", on_hand).where("on_hand_qty > 0").select(
        "product_code", F.expr(f"substring(reference_number, {len(WASTE_PREFIX) + 1})").alias("batch_reference"),
        F.when(F.col("sort_order") == EXPIRY_ROWS[0], "stock").otherwise("production").alias("source"),
        F.col("transaction_date").alias("expiration_date"), F.datediff("transaction_date", day).alias("days_left"),
        "on_hand_qty", F.when(F.col("transaction_date").isNotNull(), F.least("waste_amt", "on_hand_qty"))
        .alias("expected_waste_qty"))

"""Which batch each order was served from, and how old the goods were.

Goods are followed day by day: orders take the oldest on hand, and what is left of a batch at the end of its
last day is wasted. Single batches and order lines are then found by position: a product's batches lie one
after another on a line of units, and so do its order lines.

Most products fit into a task, which does all of this for its products in one pass over their sorted rows. For
busy products one task follows the daily totals only, and the lines are compared in chunks.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.expressions import WASTE_PREFIX
from shelfscan.operators.fifo import EXPIRY_ROWS, ORDER_ROW
from shelfscan.operators.fifo_kernel import NO_DAY
from shelfscan.operators.products_kernel import ROWS_PER_BATCH, begins, whole_products
from shelfscan.operators.simulation import daily_movements, each_product
from shelfscan.operators.steps import TOTALS, by_size, keyed_rows, running_total
from shelfscan.operators.sweep import DEFAULT_ROWS_PER_CHUNK, carry_forward
from shelfscan.session import ship_package


def sell_oldest(movements: list[dict]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Each run of units sold: day received, last day, day sold, first unit on the lines of goods and of orders, size.

    `movements` are those of `daily_movements`.
    """
    on_hand: deque[list[int]] = deque()
    received = ordered = 0
    for m in movements:
        if m["received"]:
            on_hand.append([m["last_day"], m["day"], received, m["received"]])
            received += m["received"]
        wanted = m["ordered"]
        while wanted and on_hand:
            last_day, since, unit, there = on_hand[0]
            if last_day < m["day"]:
                on_hand.popleft()
                continue
            taken = min(wanted, there)
            yield since, last_day, m["day"], unit, ordered + m["ordered"] - wanted, taken
            wanted -= taken
            on_hand[0][2:] = unit + taken, there - taken
            if taken == there:
                on_hand.popleft()
        ordered += m["ordered"]


def units_sold(ledger: DataFrame) -> DataFrame:
    """Per product, runs of units received, expiring and sold on the same days, with their place on both lines.

    `ledger` is a `fifo_ledger` with `received_date`, here and below.
    """
    ship_package(ledger.sparkSession)
    columns = ["received", "last_day", "sold", "unit", "ordered_unit", "units"]
    schema = pa.schema([("product_code", pa.string()), *[(c, pa.int32()) for c in columns[:3]],
                        *[(c, pa.int64()) for c in columns[3:]]])
    return daily_movements(ledger).mapInArrow(
        each_product("movements", lambda p: [dict(zip(columns, run)) for run in sell_oldest(p["movements"])], schema),
        "product_code string, received int, last_day int, sold int, unit long, ordered_unit long, units long")


def _overlaps(left: DataFrame, right: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Where stretches of `left` and `right` share units of their product's line.

    Both have `product_code`, `first`, `units` and a struct named `left` or `right`. Stretches of one side never
    overlap, so each shared part begins where one of the two begins.
    """
    def starts(df: DataFrame, side: str) -> DataFrame:
        return df.select("product_code", "first", F.struct((F.col("first") + F.col("units")).alias("end"),
                                                           F.col("first").alias("start"), F.col(side).alias("of")).alias(side))

    marks = starts(left, "left").unionByName(starts(right, "right"), allowMissingColumns=True).groupBy(
        "product_code", "first").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    swept = carry_forward(marks, "product_code", ["first"], ["left", "right"], rows_per_chunk)
    units = F.least("left.end", "right.end") - F.col("first")
    return swept.where(F.col("left").isNotNull() & F.col("right").isNotNull()).withColumn("units", units).where("units > 0")


def _shared(left: np.ndarray, left_units: np.ndarray, right: np.ndarray, right_units: np.ndarray) -> tuple[np.ndarray, ...]:
    """As `_overlaps`, for stretches given by first unit and size: first unit and size of each part, and whose it is."""
    first = np.union1d(left, right)
    i, j = (np.searchsorted(side, first, "right") - 1 for side in (left, right))
    units = np.minimum((left + left_units)[i], (right + right_units)[j]) - first
    found = (i >= 0) & (j >= 0) & (units > 0)
    return first[found], units[found], i[found], j[found]


def _deliveries(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the batch, row of the order line and units of each delivery, for all rows of some products.

    The products' lines of units are laid end to end.
    """
    received, ordered = (rows[c].to_numpy(zero_copy_only=False) for c in ("potential_waste_qty", "ordered_qty"))
    starts = np.flatnonzero(begins(rows, "product_code", "day_key", "sort_order"))
    columns = {"day": rows["day_key"].to_numpy()[starts], "last_day": rows["last_day"].to_numpy()[starts],
               "received": np.add.reduceat(received, starts), "ordered": np.add.reduceat(ordered, starts)}
    movements = [dict(zip(columns, m)) for m in zip(*[c.tolist() for c in columns.values()])]
    products = np.flatnonzero(begins(rows, "product_code")[starts]).tolist()
    goods, orders = (np.cumsum(columns[c]) - columns[c] for c in ("received", "ordered"))
    runs = [(int(goods[a]) + unit, int(orders[a]) + ordered_unit, units)
            for a, b in zip(products, [*products[1:], len(starts)])
            for *_, unit, ordered_unit, units in sell_oldest(movements[a:b])]
    if not runs:
        return (np.zeros(0, dtype=np.int64),) * 3
    unit, ordered_unit, size = np.array(runs, dtype=np.int64).T
    batches, lines = np.flatnonzero(received), np.flatnonzero(ordered)
    first, units, batch, run = _shared((np.cumsum(received) - received)[batches], received[batches], unit, size)
    _, units, part, line = _shared(ordered_unit[run] + first - unit[run], units,
                                   (np.cumsum(ordered) - ordered)[lines], ordered[lines])
    return batches[batch[part]], lines[line], units


def _trace_products(rows: DataFrame) -> DataFrame:
    """The deliveries of products that fit into a task."""
    ship_package(rows.sparkSession)
    of_batch = {"reference_number": "waste_label", "kind": "kind", "transaction_date": "production_date",
                "last_date": "expiration_date"}
    of_order = {"reference_number": "customer_order_number", "transaction_date": "delivery_date"}

    def trace(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_products(arrived):
            found = _deliveries(whole)
            for start in range(0, len(found[0]), ROWS_PER_BATCH):
                batch, order, units = (pa.array(f[start:start + ROWS_PER_BATCH]) for f in found)
                yield pa.RecordBatch.from_pydict({
                    "product_code": whole["product_code"].take(batch),
                    **{name: whole[c].take(batch) for c, name in of_batch.items()},
                    **{name: whole[c].take(order) for c, name in of_order.items()}, "delivered_qty": units})

    measure = sum((F.col(c) for c in TOTALS), F.lit(0))
    order = ["product_code", "day_key", "sort_order", "reference_number"]
    return (rows.withColumn("last_day", F.coalesce(F.unix_date("last_date"), F.lit(NO_DAY)))
            .sortWithinPartitions(*order, measure)
            .mapInArrow(trace, "product_code string, waste_label string, kind int, production_date date, "
                               "expiration_date date, customer_order_number string, delivery_date date, delivered_qty long")
            .select("product_code", _batch_reference("waste_label"), _source(), "production_date", "expiration_date",
                    "customer_order_number", "delivery_date", "delivered_qty"))


def _batch_reference(label: str) -> F.Column:
    return F.expr(f"substring({label}, {len(WASTE_PREFIX) + 1})").alias("batch_reference")


def _source() -> F.Column:
    return F.when(F.col("kind") == EXPIRY_ROWS[0], "stock").otherwise("production").alias("source")


def batch_order_trace(ledger: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per batch and customer order line, the units delivered from the one to the other.

    Batches are used by the day they were made, then by expiry, stock before production, then by number. A
    day's order lines are served by number. `rows_per_chunk` is for busy products.
    """
    is_batch = F.col("sort_order").isin(*EXPIRY_ROWS)
    last_day = F.coalesce(F.unix_date("transaction_date"), F.lit(NO_DAY)).cast("long")
    # Sorts the batches of a day by expiry and kind; a day's orders are a step of their own and come last.
    place = F.when(is_batch, last_day * 10 + F.col("sort_order")).otherwise(NO_DAY * 10 + 9)
    rows = ledger.where(is_batch | (F.col("sort_order") == ORDER_ROW)).select(
        "product_code", "reference_number", "produced_qty", "ordered_qty", "potential_waste_qty",
        F.when(is_batch, F.col("received_date")).otherwise(F.col("transaction_date")).alias("transaction_date"),
        place.alias("sort_order"), F.col("sort_order").alias("kind"), F.col("transaction_date").alias("last_date"))
    return by_size(rows, _trace_products, lambda busy: _trace_busy(busy, rows_per_chunk))


def _trace_busy(rows: DataFrame, rows_per_chunk: int) -> DataFrame:
    """The deliveries of busy products, whose lines are compared in chunks."""
    def on_line(measure: str, item: F.Column, side: str) -> DataFrame:
        placed = running_total(rows.where(F.col(measure) > 0), measure, "last_unit", ties=False)
        return placed.select("product_code", (F.col("last_unit") - F.col(measure)).alias("first"),
                             F.col(measure).alias("units"), item.alias(side))

    batch = F.struct(_batch_reference("reference_number"), _source(),
                     F.col("transaction_date").alias("production_date"), F.col("last_date").alias("expiration_date"))
    order = F.struct(F.col("reference_number").alias("customer_order_number"), F.col("transaction_date").alias("delivery_date"))
    ledger = rows.select("product_code", *TOTALS, F.col("last_date").alias("transaction_date"),
                         F.col("kind").alias("sort_order"), F.col("transaction_date").alias("received_date"))
    sold = units_sold(ledger).select("product_code", F.col("unit").alias("first"), "units", F.col("ordered_unit").alias("right"))
    from_batches = _overlaps(on_line("potential_waste_qty", batch, "left"), sold, rows_per_chunk).select(
        "product_code", (F.col("right.of") + F.col("first") - F.col("right.start")).alias("first"), "units",
        F.col("left.of").alias("left"))
    return _overlaps(from_batches, on_line("ordered_qty", order, "right"), rows_per_chunk).select(
        "product_code", "left.of.*", "right.of.*", F.col("units").alias("delivered_qty"))


def sold_stock_age(sold: DataFrame) -> DataFrame:
    """Per product, the units of `units_sold` by their age in days when sold.

    The shares are of the product's units sold; cumulative_share runs from the youngest age.
    """
    ages = sold.groupBy("product_code", (F.col("sold") - F.col("received")).alias("age_days")).agg(
        F.sum("units").alias("units_sold"))
    product = Window.partitionBy("product_code")
    total = F.sum("units_sold").over(product)
    upto = product.orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ages.select("product_code", "age_days", "units_sold", (F.col("units_sold") / total).alias("share_of_units"),
                       (F.sum("units_sold").over(upto) / total).alias("cumulative_share"))


def stock_age_on_hand(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product, units on hand at the end of `as_of` by their age in days: received, neither sold nor expired."""
    day = F.unix_date(F.lit(as_of))
    received = keyed_rows(ledger).where(F.col("sort_order").isin(*EXPIRY_ROWS)).select(
        "product_code", F.unix_date("received_date").alias("received"), F.col("day_key").alias("last_day"),
        F.col("potential_waste_qty").alias("units"))
    gone = units_sold(ledger).where(F.col("sold") <= day).select("product_code", "received", "last_day", -F.col("units"))
    ages = received.union(gone).where((F.col("received") <= day) & (F.col("last_day") > day)).groupBy(
        "product_code", (day - F.col("received")).alias("age_days")).agg(F.sum("units").alias("units_on_hand"))
    total = F.sum("units_on_hand").over(Window.partitionBy("product_code"))
    return ages.where("units_on_hand > 0").withColumn("share_of_units", F.col("units_on_hand") / total)

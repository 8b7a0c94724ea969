"""What-ifs that change their own input from day to day, followed through one product at a time.

A product's movements are first summed up by day, so what a task holds of it is bounded by the calendar,
however busy the product is.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.operators.fifo import EXPIRY_ROWS, ORDER_ROW, PRODUCTION_ROW
from shelfscan.operators.fifo_kernel import NO_DAY
from shelfscan.operators.steps import TOTALS, keyed_rows, running_total, sliced_rows
from shelfscan.session import ship_package


def propose_runs(days: list[dict], shelf_life: int | None, lot_size: int) -> Iterator[tuple[int, int, int]]:
    """Day, size and missed units of each run that a product needs to fill all orders."""
    stock = alive = 0
    expiring: dict[int, int] = {}
    for day in days:
        # Proposed runs that have expired since the last day: no more than the units still alive stay.
        for past in [d for d in expiring if d < day["day_key"]]:
            alive -= expiring.pop(past)
            stock = min(stock, alive)
        stock += day["produced_qty"] - day["ordered_qty"]
        alive += day["produced_qty"]
        if stock < 0:
            run = -(stock // lot_size) * lot_size
            yield day["day_key"], run, -stock
            stock, alive = stock + run, alive + run
            if shelf_life is not None and shelf_life >= 0:
                last = day["day_key"] + shelf_life
                expiring[last] = expiring.get(last, 0) + run
        alive -= day["potential_waste_qty"] + expiring.pop(day["day_key"], 0)
        stock = min(stock, alive)


def each_product(days: str, compute: Callable[[dict], list[dict]], schema: pa.Schema) -> Callable:
    """A function for `mapInArrow` that computes rows from one product at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))
            rows = [{"product_code": p["product_code"], **r} for p in products if p[days] for r in compute(p)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def production_proposals(ledger: DataFrame, products: DataFrame, lot_size: int = 10) -> DataFrame:
    """The extra production runs, in whole lots, with which no order of the ledger misses a unit.

    Days are taken in order. If orders still miss units, a run is proposed for that day. From then on it
    counts like a planned one: its surplus serves later orders, or expires after the product's shelf life.
    """
    if lot_size < 1:
        raise ValueError("lot_size must be 1 or more")
    ship_package(ledger.sparkSession)
    days = keyed_rows(ledger).where(F.col("day_key") < NO_DAY).groupBy("product_code", "day_key").agg(
        *[F.sum(c).alias(c) for c in TOTALS])
    listed = days.groupBy("product_code").agg(
        F.sort_array(F.collect_list(F.struct("day_key", *TOTALS))).alias("days")).join(
        products.select("product_code", "shelf_life_days"), "product_code", "left")
    schema = pa.schema([("product_code", pa.string()), ("day", pa.int32()), ("qty", pa.int64()), ("missed_qty", pa.int64())])

    def compute(product: dict) -> list[dict]:
        return [{"day": day, "qty": run, "missed_qty": missed}
                for day, run, missed in propose_runs(product["days"], product["shelf_life_days"], lot_size)]

    runs = listed.mapInArrow(each_product("days", compute, schema),
                             "product_code string, day int, qty long, missed_qty long")
    date, life = F.date_from_unix_date("day"), F.col("shelf_life_days")
    return runs.join(products.select("product_code", "shelf_life_days"), "product_code", "left").select(
        "product_code", date.alias("production_date"), "qty", "missed_qty",
        F.when(life >= 0, F.date_add(date, life)).alias("expiration_date"))


def sell_freshest(movements: list[dict]) -> int:
    """Units missed if orders always take the goods made last, and of those the ones that keep longest.

    `movements` are sorted by day, on each day receipts by expiry before the orders.
    """
    on_hand: list[list[int]] = []
    missed = 0
    for m in movements:
        if m["received"]:
            on_hand.append([m["last_day"], m["received"]])
        wanted = m["ordered"]
        while wanted and on_hand:
            last_day, there = on_hand[-1]
            if last_day < m["day"]:
                on_hand.pop()
                continue
            taken = min(wanted, there)
            wanted, on_hand[-1][1] = wanted - taken, there - taken
            if taken == there:
                on_hand.pop()
        missed += wanted
    return missed


def daily_movements(ledger: DataFrame) -> DataFrame:
    """Per product, its `movements` by day: receipts by expiry, then the orders.

    `ledger` is a `fifo_ledger` with `received_date`.
    """
    zero = F.lit(0).cast("long")
    rows = keyed_rows(ledger)
    receipts = rows.where(F.col("sort_order").isin(*EXPIRY_ROWS)).groupBy(
        "product_code", F.unix_date("received_date").alias("day"), F.col("day_key").alias("last_day")).agg(
        F.sum("potential_waste_qty").alias("received")).withColumn("ordered", zero)
    orders = rows.where(F.col("sort_order") == ORDER_ROW).groupBy("product_code", F.col("day_key").alias("day")).agg(
        F.sum("ordered_qty").alias("ordered")).withColumns({"received": zero, "last_day": F.lit(NO_DAY)})
    movement = F.struct("day", (F.col("ordered") > 0).alias("is_order"), "last_day", "received", "ordered")
    return receipts.unionByName(orders).groupBy("product_code").agg(
        F.sort_array(F.collect_list(movement)).alias("movements"))


def freshest_first_what_if(ledger: DataFrame, totals: DataFrame) -> DataFrame:
    """Missed sales and waste if customers took the freshest goods, next to those of the projection.

    `ledger` is a `fifo_ledger` with `received_date`, `totals` the `product_totals` of its projection. All
    that is never sold is wasted in the end.
    """
    ship_package(ledger.sparkSession)
    schema = pa.schema([("product_code", pa.string()), ("missed", pa.int64())])
    missed = daily_movements(ledger).mapInArrow(
        each_product("movements", lambda p: [{"missed": sell_freshest(p["movements"])}], schema),
        "product_code string, missed long")
    return totals.join(missed, "product_code").select(
        "product_code", F.col("missed_sales_qty").alias("base_missed"), F.col("waste_qty").alias("base_waste"),
        F.col("missed").alias("whatif_missed"),
        (F.col("produced_qty") - F.col("ordered_qty") + F.col("missed")).alias("whatif_waste"))


def cut_runs(days: list[dict], runs: list[dict]) -> Iterator[tuple[int, int, int]]:
    """Day, first unit and size of what can be left out of each day's production without one more missed unit.

    `runs` are the units produced by day; the first unit counts from the product's first run. The latest day
    is cut first. A unit left out is missing from the stock until, after its own expiry, another unit goes to
    waste that would now be sold in its place. Until then no day's orders may need it.
    """
    stock = alive = waste = 0
    after_orders, wasted = [], []
    for day in days:
        stock = max(0, stock + day["produced_qty"] - day["ordered_qty"])
        after_orders.append(stock)
        alive += day["produced_qty"] - day["potential_waste_qty"]
        waste += max(0, stock - alive)
        wasted.append(waste)
        stock = min(stock, alive)
    level, wasted, keys = np.array(after_orders), np.array([0, *wasted]), [day["day_key"] for day in days]
    first = sum(run["qty"] for run in runs)
    for run in reversed(runs):
        first -= run["qty"]
        made, gone = bisect_left(keys, run["day"]), bisect_left(keys, run["last_day"])
        if not level[made]:
            continue
        replaced = np.maximum(0, wasted[made:] - wasted[gone])
        cut = int(min(run["qty"], (level[made:] + replaced[:-1]).min()))
        if cut:
            level[made:] -= np.maximum(0, cut - replaced[:-1])
            wasted[made:] -= np.minimum(cut, replaced)
            yield run["day"], first, cut


def production_cut_proposals(ledger: DataFrame) -> DataFrame:
    """How many units each planned run can be cut by while every order keeps what it gets.

    `ledger` is a `fifo_ledger` with `received_date`. Later runs are cut before earlier ones, and runs of one
    day by order number. Each unit cut is one unit less of waste.
    """
    ship_package(ledger.sparkSession)
    keyed = keyed_rows(ledger)
    days = keyed.groupBy("product_code", "day_key").agg(*[F.sum(c).alias(c) for c in TOTALS]).groupBy(
        "product_code").agg(F.sort_array(F.collect_list(F.struct("day_key", *TOTALS))).alias("days"))
    runs = keyed.where(F.col("sort_order") == EXPIRY_ROWS[1]).groupBy(
        "product_code", F.unix_date("received_date").alias("day"), F.col("day_key").alias("last_day")).agg(
        F.sum("potential_waste_qty").alias("qty")).groupBy("product_code").agg(
        F.sort_array(F.collect_list(F.struct("day", "last_day", "qty"))).alias("runs"))
    schema = pa.schema([("product_code", pa.string()), ("day_key", pa.int32()), ("first", pa.int64()), ("cut", pa.int64())])

    def compute(product: dict) -> list[dict]:
        return [{"day_key": day, "first": first, "cut": cut} for day, first, cut in cut_runs(product["days"], product["runs"])]

    cuts = days.join(runs, "product_code").mapInArrow(
        each_product("runs", compute, schema), "product_code string, day_key int, first long, cut long")
    receipts = sliced_rows(ledger.where(F.col("sort_order") == PRODUCTION_ROW))
    lines = running_total(receipts, "produced_qty", "last_unit", ties=False).join(cuts, ["product_code", "day_key"])
    left = F.col("first") + F.col("cut") - F.col("last_unit") + F.col("produced_qty")
    return lines.withColumn("cut_qty", F.least("produced_qty", left)).where("cut_qty > 0").select(
        "product_code", F.col("reference_number").alias("production_order_number"),
        F.col("transaction_date").alias("production_date"), F.col("produced_qty").alias("qty"), "cut_qty")

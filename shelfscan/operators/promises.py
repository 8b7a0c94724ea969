"""What can be promised for certain to each customer order when it is booked.

Whether an order can still be promised depends on the goods and on the orders booked before it, but not on
which of those came first: any way to serve as many of their units as possible leaves the same room. So a busy
product's orders are cut into chunks by booking time. Each chunk starts from the units that earlier chunks
ordered by day, and all chunks run at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.operators.fifo import ORDER_ROW
from shelfscan.operators.steps import keyed_rows, written
from shelfscan.session import ship_package

ROWS_PER_CHUNK = 200_000

BOOKING_ORDER = ["recorded_at", "customer_order_number", "delivery_date", "qty"]

PROMISE_SCHEMA = ("product_code string, customer_order_number string, delivery_date date, recorded_at timestamp, "
                  "ordered_qty long, promised_qty long")


def promise_in_turn(produced: np.ndarray, expired: np.ndarray, booked: np.ndarray, days: np.ndarray,
                    wanted: np.ndarray) -> np.ndarray:
    """Units promised to each order, given the units produced, expired and ordered before by day.

    `days` are the orders' delivery days as positions in the first three arrays.
    """
    served = np.empty_like(booked)
    stock = alive = 0
    for i in range(len(booked)):
        there = stock + int(produced[i])
        served[i] = min(int(booked[i]), there)
        alive += int(produced[i]) - int(expired[i])
        stock = min(there - int(served[i]), alive)
    sold = np.cumsum(served)
    unsold, unsold_expired = np.cumsum(produced) - sold, np.cumsum(expired) - sold
    promised = np.zeros_like(wanted)
    for i, (day, qty) in enumerate(zip(days.tolist(), wanted.tolist())):
        wasted_before = max(0, int(unsold_expired[:day].max())) if day else 0
        units = min(qty, int(unsold[day:].min()) - wasted_before)
        if units > 0:
            promised[i] = units
            unsold[day:] -= units
            unsold_expired[day:] -= units
    return promised


def _promise_chunk(orders: pa.Table, by_day: pa.Table) -> pa.Table:
    orders = orders.sort_by([(c, "ascending") for c in BOOKING_ORDER])
    delivery = orders["delivery_date"].cast(pa.int32()).to_numpy()
    moved = by_day["day_key"].to_numpy()
    days = np.unique(np.concatenate([delivery, moved]))
    totals = np.zeros((3, len(days)), dtype=np.int64)
    for total, column in zip(totals, ("produced", "expired", "booked")):
        np.add.at(total, np.searchsorted(days, moved), by_day[column].to_numpy())
    promised = promise_in_turn(*totals, np.searchsorted(days, delivery), orders["qty"].to_numpy())
    return orders.select(["product_code", "customer_order_number", "delivery_date", "recorded_at", "qty"]).rename_columns(
        ["product_code", "customer_order_number", "delivery_date", "recorded_at", "ordered_qty"]).append_column(
        "promised_qty", pa.array(promised))


def order_promises(ledger: DataFrame, orders: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per customer order line, the units promised to it if whoever books first is served first.

    `orders` are the usable customer orders, `ledger` the `fifo_ledger` with their products' goods. A promise is
    the largest that can be kept next to all earlier ones.
    """
    ship_package(ledger.sparkSession)
    orders = written(orders.select("product_code", *BOOKING_ORDER))
    goods = keyed_rows(ledger.where(F.col("sort_order") != ORDER_ROW)).groupBy("product_code", "day_key").agg(
        F.sum("produced_qty").alias("produced"), F.sum("potential_waste_qty").alias("expired"))
    busy = dict(orders.groupBy("product_code").count().where(F.col("count") > rows_per_chunk).collect())
    if not busy:
        return _promise_whole(orders, goods)
    goods = written(goods)
    chunks = math.ceil(sum(busy.values()) / rows_per_chunk)
    is_busy = F.col("product_code").isin(list(busy))
    return _promise_whole(orders.where(~is_busy), goods.where(~is_busy)).unionByName(
        _promise_in_chunks(orders.where(is_busy), goods.where(is_busy), chunks))


def _promise_whole(orders: DataFrame, goods: DataFrame) -> DataFrame:
    """The promises for products whose orders fit into one chunk."""
    by_day = goods.withColumn("booked", F.lit(0).cast("long"))
    return orders.groupBy("product_code").cogroup(by_day.groupBy("product_code")).applyInArrow(
        _promise_chunk, PROMISE_SCHEMA)


def _promise_in_chunks(orders: DataFrame, goods: DataFrame, least: int) -> DataFrame:
    """The promises for busy products, whose orders are cut into `least` chunks or more."""
    parts = max(orders.sparkSession.sparkContext.defaultParallelism, least)
    # Written once, so that a lost executor can't move an order to another chunk.
    chunked = written(orders.repartitionByRange(parts, "product_code", *BOOKING_ORDER).withColumn(
        "chunk", F.spark_partition_id()))

    zero = F.lit(0).cast("long")
    ordered = written(chunked.groupBy("product_code", "chunk", F.unix_date("delivery_date").alias("day_key")).agg(
        F.sum("qty").alias("qty")))
    chunks = ordered.select("product_code", "chunk").distinct()
    # Every chunk needs each day that its product has orders on, also those without one of its own.
    earlier = Window.partitionBy("product_code", "day_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    booked = ordered.select("product_code", "day_key").distinct().join(chunks, "product_code").join(
        ordered, ["product_code", "chunk", "day_key"], "left").select(
        "product_code", "chunk", "day_key", zero.alias("produced"), zero.alias("expired"),
        F.coalesce(F.sum("qty").over(earlier), zero).alias("booked"))
    by_day = booked.unionByName(goods.join(chunks, "product_code").withColumn("booked", zero))
    return chunked.groupBy("product_code", "chunk").cogroup(by_day.groupBy("product_code", "chunk")).applyInArrow(
        _promise_chunk, PROMISE_SCHEMA)

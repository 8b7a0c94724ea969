"""Sell-through of batches: how much of each was sold, wasted or is still on hand in the projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.expressions import WASTE_PREFIX
from shelfscan.operators.fifo import ORDER_ROW
from shelfscan.operators.reports import row_amounts

# Receipt kinds by the projection's sort_order (0 stock receipt, 1 production receipt).
SOURCE_BY_SORT_ORDER = {0: "stock_batch", 1: "production_order"}

SELL_THROUGH_COLUMNS = ["product_code", "reference_number", "source", "received_date",
                        "received_qty", "sold_qty", "wasted_qty", "on_hand_qty", "sell_through"]


def batch_sell_through(projection: DataFrame) -> DataFrame:
    """Per stock batch or production run: units sold, wasted and still on hand, and the share sold.

    A batch's waste is that of its own expiry row, as in `reports.waste_by_batch`. What the
    projection has left for batches without an expiry date is still on hand. All other units were
    sold. Receipts that share a product, source and reference count as one batch, dated by the first.
    """
    receipt = F.col("sort_order").isin(*SOURCE_BY_SORT_ORDER)
    reference = F.when(receipt, F.col("reference_number")).otherwise(
        F.expr(f"substring(reference_number, {len(WASTE_PREFIX) + 1})"))
    source = F.when(F.col("sort_order").isin(0, 3), SOURCE_BY_SORT_ORDER[0]).otherwise(
        SOURCE_BY_SORT_ORDER[1])
    left = F.when(~receipt, F.col("waste_amt")).otherwise(0)
    dated = F.col("transaction_date").isNotNull()
    per_batch = row_amounts(projection).where(F.col("sort_order") != ORDER_ROW).groupBy(
        "product_code", reference.alias("reference_number"), source.alias("source")).agg(
        F.min(F.when(receipt, F.col("transaction_date"))).alias("received_date"),
        F.sum("produced_qty").alias("received_qty"),
        F.sum(F.when(dated, left).otherwise(0)).alias("wasted_qty"),
        F.sum(F.when(~dated, left).otherwise(0)).alias("on_hand_qty"))
    sold = F.col("received_qty") - F.col("wasted_qty") - F.col("on_hand_qty")
    return (per_batch.where(F.col("received_qty") > 0).withColumn("sold_qty", sold)
            .withColumn("sell_through", F.col("sold_qty") / F.col("received_qty"))
            .select(*SELL_THROUGH_COLUMNS))


SHELF_LIFE_COLUMNS = ["shelf_life_days", "products", "batches", "received_qty", "sold_qty",
                      "wasted_qty", "on_hand_qty", "sell_through", "waste_rate"]


def sell_through_by_shelf_life(per_batch: DataFrame, products: DataFrame) -> DataFrame:
    """Batch sell-through and waste rate grouped by the product's shelf life in days.

    Compares short-lived with long-lived goods. Batches of products missing from the products
    table fall under a NULL shelf life. Rates are of units received.
    """
    shelf = products.select("product_code", "shelf_life_days")
    grouped = per_batch.join(shelf, "product_code", "left").groupBy("shelf_life_days").agg(
        F.countDistinct("product_code").alias("products"), F.count("*").alias("batches"),
        *[F.sum(c).alias(c) for c in ("received_qty", "sold_qty", "wasted_qty", "on_hand_qty")])
    return grouped.select(
        *SHELF_LIFE_COLUMNS[:-2],
        (F.col("sold_qty") / F.col("received_qty")).alias("sell_through"),
        (F.col("wasted_qty") / F.col("received_qty")).alias("waste_rate"),
    ).orderBy(F.col("shelf_life_days").asc_nulls_last())

"""Usable movement rows and the three event ledgers built from them.

Usable rows: a row repeated identically in every column counts once; rows with a NULL product
code, reference, quantity or date, or a negative quantity, are dropped, as are stock batches
that expire before they are made. Codes are compared exactly, and codes that match no product
are kept. Zero quantities are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.expressions import add_days, waste_label
from shelfscan.sources.tables import Inputs

# Per movement table: its reference column and the column that dates its receipt or delivery.
REFERENCE_COLUMN = {
    "stock_batches": "batch_number",
    "production_orders": "production_order_number",
    "customer_orders": "customer_order_number",
}
DATE_COLUMN = {
    "stock_batches": "production_date",
    "production_orders": "production_date",
    "customer_orders": "delivery_date",
}

# Reasons a row is unusable, in the order they are checked.
REASONS = ("null_product_code", "null_reference", "null_qty", "negative_qty", "null_date",
           "expiry_before_production")

LEDGER_COLUMNS = ["product_code", "reference_number", "qty", "transaction_date", "sort_order"]
FIFO_LEDGER_COLUMNS = ["product_code", "reference_number", "produced_qty", "ordered_qty",
                       "potential_waste_qty", "transaction_date", "sort_order"]


def unusable_reason(table: str) -> Column:
    """First failing check of the usable rule, or NULL for a usable row."""
    ref = F.col(REFERENCE_COLUMN[table])
    day = F.col(DATE_COLUMN[table])
    qty = F.col("qty")
    expr = (F.when(F.col("product_code").isNull(), F.lit("null_product_code"))
            .when(ref.isNull(), F.lit("null_reference"))
            .when(qty.isNull(), F.lit("null_qty"))
            .when(qty < 0, F.lit("negative_qty"))
            .when(day.isNull(), F.lit("null_date")))
    if table == "stock_batches":
        expr = expr.when(F.col("expiration_date") < F.col("production_date"),
                         F.lit("expiry_before_production"))
    return expr


def is_usable(table: str) -> Column:
    """Row-level part of the usable rule (repeats are removed separately)."""
    ref = F.col(REFERENCE_COLUMN[table])
    day = F.col(DATE_COLUMN[table])
    cond = (F.col("product_code").isNotNull() & ref.isNotNull() & F.col("qty").isNotNull()
            & (F.col("qty") >= 0) & day.isNotNull())
    if table == "stock_batches":
        cond = cond & ~F.coalesce(F.col("expiration_date") < F.col("production_date"), F.lit(False))
    return cond


def usable_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct usable rows of one movement table.

    The row filter runs first (it is pushed into the scan), so only usable rows are shuffled
    for the de-duplication, which hashes every column and is therefore not skewed by hot keys.
    """
    return df.where(is_usable(table)).dropDuplicates()


def usable_inputs(inputs: Inputs) -> Inputs:
    """The same inputs with every movement table reduced to its distinct usable rows."""
    return inputs.replace(**{name: usable_rows(df, name) for name, df in inputs.movements().items()})


def production_expiry(production_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each usable production order with its product's shelf life and expiry date.

    Left join: an unknown product keeps its row with NULL shelf life and expiry. The join is
    left to the optimizer, which broadcasts products only when their measured size is under
    the broadcast threshold and otherwise shuffles (with AQE splitting skewed partitions).
    """
    po = usable_rows(production_orders, "production_orders")
    shelf = products.select("product_code", "shelf_life_days")
    return (po.join(shelf, "product_code", "left")
            .select("product_code", "production_order_number", "qty", "production_date",
                    "shelf_life_days",
                    add_days(F.col("production_date"), F.col("shelf_life_days"))
                    .alias("expiration_date")))


def _expiring_production(inputs: Inputs, usable: bool) -> DataFrame:
    po = inputs.production_orders
    if not usable:
        po = usable_rows(po, "production_orders")
    shelf = inputs.products.select("product_code", "shelf_life_days")
    return (po.join(shelf, "product_code", "left")
            .withColumn("expiration_date",
                        add_days(F.col("production_date"), F.col("shelf_life_days"))))


def availability_ledger(inputs: Inputs, usable: bool = False) -> DataFrame:
    """Signed ledger: receipts positive (sort_order 0), customer orders negative (1).

    `usable=True` means the inputs are already reduced to usable rows.
    """
    u = inputs if usable else usable_inputs(inputs)
    stock = u.stock_batches.select(
        "product_code", F.col("batch_number").alias("reference_number"), "qty",
        F.col("production_date").alias("transaction_date"), F.lit(0).alias("sort_order"))
    prod = u.production_orders.select(
        "product_code", F.col("production_order_number").alias("reference_number"), "qty",
        F.col("production_date").alias("transaction_date"), F.lit(0).alias("sort_order"))
    orders = u.customer_orders.select(
        "product_code", F.col("customer_order_number").alias("reference_number"),
        (-F.col("qty")).alias("qty"), F.col("delivery_date").alias("transaction_date"),
        F.lit(1).alias("sort_order"))
    return union_all(stock, prod, orders)


def expiry_ledger(inputs: Inputs, usable: bool = False) -> DataFrame:
    """Signed ledger: customer orders positive (sort_order 0), expiring batches negative (1).

    Expiry dates may be NULL (unknown product, unknown shelf life, undated batch); such rows
    sort after every dated row of their product.
    """
    u = inputs if usable else usable_inputs(inputs)
    orders = u.customer_orders.select(
        "product_code", F.col("customer_order_number").alias("reference_number"), "qty",
        F.col("delivery_date").alias("transaction_date"), F.lit(0).alias("sort_order"))
    stock = u.stock_batches.select(
        "product_code", F.col("batch_number").alias("reference_number"),
        (-F.col("qty")).alias("qty"), F.col("expiration_date").alias("transaction_date"),
        F.lit(1).alias("sort_order"))
    prod = _expiring_production(u, usable=True).select(
        "product_code", F.col("production_order_number").alias("reference_number"),
        (-F.col("qty")).alias("qty"), F.col("expiration_date").alias("transaction_date"),
        F.lit(1).alias("sort_order"))
    return union_all(orders, stock, prod)


def fifo_ledger(inputs: Inputs, usable: bool = False, received_date: bool = False) -> DataFrame:
    """Three-measure ledger: a receipt and an expiry row per batch, one row per order.

    With `received_date`, a column of that name tells when a row's batch was received.

    sort_order: 0 stock receipt, 1 production receipt, 2 customer order, 3 stock expiry,
    4 production expiry. Goods can be sold on the day they are made and on the day they expire.
    """
    u = inputs if usable else usable_inputs(inputs)
    zero = F.lit(0).cast("long")

    def row(ref, produced, ordered, waste, day, order):
        return F.struct(ref.alias("reference_number"), produced.alias("produced_qty"),
                        ordered.alias("ordered_qty"), waste.alias("potential_waste_qty"),
                        day.alias("transaction_date"), F.lit(order).alias("sort_order"),
                        F.col("production_date").alias("received_date"))

    def receipt_and_expiry(df, ref_col, receipt_order):
        # one scan and one de-duplication per table: both rows come from the same input row
        ref, qty = F.col(ref_col), F.col("qty")
        pair = F.array(row(ref, qty, zero, zero, F.col("production_date"), receipt_order),
                       row(waste_label(ref), zero, zero, qty, F.col("expiration_date"),
                           receipt_order + 3))
        return df.select("product_code", F.inline(pair))

    orders = u.customer_orders.select(
        "product_code", F.col("customer_order_number").alias("reference_number"),
        zero.alias("produced_qty"), F.col("qty").alias("ordered_qty"),
        zero.alias("potential_waste_qty"), F.col("delivery_date").alias("transaction_date"),
        F.lit(2).alias("sort_order"), F.lit(None).cast("date").alias("received_date"))
    return union_all(
        receipt_and_expiry(u.stock_batches, "batch_number", 0),
        receipt_and_expiry(_expiring_production(u, usable=True), "production_order_number", 1),
        orders).select(*FIFO_LEDGER_COLUMNS, *["received_date"] * received_date)


def with_expiry(rows: DataFrame, products: DataFrame) -> DataFrame:
    """`movement_rows` in which production runs have their expiry date, from the product's shelf life."""
    is_run = F.col("source_table") == "production_orders"
    runs = rows.where(is_run).join(products.select("product_code", "shelf_life_days"), "product_code", "left")
    return rows.where(~is_run).unionByName(runs.withColumn(
        "expiration_date", add_days(F.col("transaction_date"), F.col("shelf_life_days"))).select(*rows.columns))


def fifo_ledger_of_movements(rows: DataFrame) -> DataFrame:
    """`fifo_ledger` of distinct usable rows from `with_expiry`, made without moving any row."""
    zero = F.lit(0).cast("long")
    is_order = F.col("source_table") == "customer_orders"
    kind = F.when(is_order, 2).when(F.col("source_table") == "stock_batches", 0).otherwise(1)
    ref, qty = F.col("reference_number"), F.col("qty")

    def event(ref, produced, ordered, waste, day, order):
        return F.struct(ref.alias("reference_number"), produced.alias("produced_qty"), ordered.alias("ordered_qty"),
                        waste.alias("potential_waste_qty"), F.col(day).alias("transaction_date"),
                        order.alias("sort_order"))

    moved = event(ref, F.when(is_order, zero).otherwise(qty), F.when(is_order, qty).otherwise(zero), zero,
                  "transaction_date", kind)
    expired = event(waste_label(ref), zero, zero, qty, "expiration_date", kind + 3)
    return rows.select("product_code", F.inline(F.when(is_order, F.array(moved)).otherwise(F.array(moved, expired)))
                       ).select(*FIFO_LEDGER_COLUMNS)


def union_all(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    return reduce(DataFrame.unionByName, dfs)


def movement_rows(inputs: Inputs) -> DataFrame:
    """All three movement tables in one shape, unfiltered, with the unusable reason per row.

    Columns: source_table, product_code, reference_number, qty, transaction_date,
    expiration_date, recorded_at, reason (NULL when usable).
    """
    parts = []
    for name, df in inputs.movements().items():
        exp = F.col("expiration_date") if name == "stock_batches" else F.lit(None).cast("date")
        parts.append(df.select(
            F.lit(name).alias("source_table"), "product_code",
            F.col(REFERENCE_COLUMN[name]).alias("reference_number"), "qty",
            F.col(DATE_COLUMN[name]).alias("transaction_date"), exp.alias("expiration_date"),
            "recorded_at", unusable_reason(name).alias("reason")))
    return union_all(*parts)

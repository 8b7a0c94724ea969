"""Small planning tables built in the tests."""

from __future__ import annotations

import datetime as dt

from shelfscan.sources.tables import SCHEMAS, Inputs

T0 = dt.datetime(2024, 1, 1, 8, 0, tzinfo=dt.timezone.utc)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_inputs(spark, products=(), stock=(), production=(), orders=()) -> Inputs:
    """Rows without recorded_at get a fixed early timestamp."""
    def with_ts(rows, width):
        return [tuple(r) + ((T0,) if len(r) == width - 1 else ()) for r in rows]
    return Inputs(
        products=spark.createDataFrame(list(products), SCHEMAS["products"]),
        stock_batches=spark.createDataFrame(with_ts(stock, 6), SCHEMAS["stock_batches"]),
        production_orders=spark.createDataFrame(with_ts(production, 5),
                                                SCHEMAS["production_orders"]),
        customer_orders=spark.createDataFrame(with_ts(orders, 5), SCHEMAS["customer_orders"]))


def cupcake_inputs(spark) -> Inputs:
    """One product's published sample timeline: shelf life 7 days, one batch on hand."""
    code = "cupc01"
    production = [(code, ref, qty, d(day)) for ref, qty, day in [
        ("po#77", 20, "2024-08-01"), ("po#80", 20, "2024-08-04"), ("po#83", 20, "2024-08-07"),
        ("po#79", 20, "2024-08-15"), ("po#82", 40, "2024-08-18"), ("po#95", 10, "2024-08-23")]]
    orders = [(code, ref, qty, d(day)) for ref, qty, day in [
        ("c#123", 8, "2024-07-27"), ("c#124", 3, "2024-07-28"), ("c#125", 15, "2024-08-01"),
        ("c#126", 15, "2024-08-02"), ("c#127", 6, "2024-08-04"), ("c#128", 20, "2024-08-05"),
        ("c#129", 30, "2024-08-06"), ("c#130", 5, "2024-08-08"), ("c#154", 12, "2024-08-25"),
        ("c#155", 3, "2024-08-28"), ("c#156", 5, "2024-09-02"), ("c#157", 8, "2024-09-03"),
        ("c#158", 24, "2024-09-04"), ("c#159", 2, "2024-09-06")]]
    return make_inputs(spark, products=[(code, "chocolate cupcake", 7)],
                       stock=[(code, "24G25A", 12, d("2024-07-25"), d("2024-08-01"))],
                       production=production, orders=orders)


def timeline(df, *cols):
    """Rows of one product in timeline order (undated last), as tuples of `cols`."""
    from pyspark.sql import functions as F
    order = [F.col("transaction_date").asc_nulls_last(), "sort_order"]
    if "reference_number" in df.columns:
        order.append("reference_number")
    return [tuple(r) for r in df.orderBy(*order).select(*cols).collect()]

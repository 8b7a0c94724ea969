"""Approximate statistics with bounded error: quantile sketches and HyperLogLog counts.

Spark's `percentile_approx` keeps a mergeable quantile summary per group (rank error at most
n / accuracy, and it always returns a value from the data); `approx_count_distinct` keeps a
HyperLogLog++ sketch. Both merge partial results across partitions, so hot groups cost no
more than their share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.operators.ledger import usable_rows

# Rank error <= n / ACCURACY, well inside 1% of n.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 5% is five deviations away.
DISTINCT_RSD = 0.01


def approx_daily_demand_quantiles(customer_orders: DataFrame) -> DataFrame:
    """Per product: number of order days, and approximate p50/p90/p99 of daily ordered units."""
    daily = (usable_rows(customer_orders, "customer_orders")
             .groupBy("product_code", "delivery_date").agg(F.sum("qty").alias("day_qty")))
    q = F.percentile_approx("day_qty", [0.5, 0.9, 0.99], ACCURACY)
    return daily.groupBy("product_code").agg(F.count("*").alias("days"), q.alias("q")).select(
        "product_code", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_waste_rate_percentiles(totals: DataFrame) -> DataFrame:
    """Across products with production: approximate percentiles of waste / produced."""
    rates = totals.where(F.col("produced_qty") > 0).select(
        (F.col("waste_qty").cast("double") / F.col("produced_qty")).alias("rate"))
    q = F.percentile_approx("rate", [0.1, 0.5, 0.9, 0.99], ACCURACY)
    return rates.agg(F.count("*").alias("products"), q.alias("q")).select(
        "products", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"), F.col("q")[3].alias("p99"))


def approx_distinct_products_per_day(customer_orders: DataFrame) -> DataFrame:
    """Per delivery day: exact order lines and the approximate number of distinct products."""
    orders = usable_rows(customer_orders, "customer_orders")
    return orders.groupBy("delivery_date").agg(
        F.count("*").alias("order_lines"),
        F.approx_count_distinct("product_code", DISTINCT_RSD).alias("products"))

"""The naive two-pass estimate of waste and stock, kept with its known defects.

Pass one reads waste off the expiry balance: wherever its cumulative shortfall deepens, the
difference is booked as waste. This undercounts: every order offsets expiring stock even when
it could not be filled, and a change on a product's first row is lost. Pass two books that
waste as extra orders and floors the availability balance, which can overstate stock.

Both passes work on steps of tied rows (product, day, sort_order): the shortfall is shared by
a step's rows, so only a step's first row (by reference, then quantity) can carry a change.
Steps are aggregated before any per-product ordering, so busy products never sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.expressions import waste_label
from shelfscan.operators.ledger import availability_ledger, expiry_ledger, union_all
from shelfscan.operators.running import floored_running_total, step_running_totals
from shelfscan.sources.tables import Inputs

NAIVE_WASTE_COLUMNS = ["product_code", "reference_number", "qty", "transaction_date"]
_STEP = ("transaction_date", "sort_order")


def naive_waste_from_ledger(ledger: DataFrame) -> DataFrame:
    """Naive waste rows (negative qty) from an expiry ledger."""
    steps = step_running_totals(ledger)
    w = Window.partitionBy("product_code").orderBy(F.col("transaction_date").asc_nulls_last(),
                                                   F.col("sort_order").asc())
    shortfall = F.least(F.col("min_running_total_v1"), F.lit(0))
    change = steps.select("product_code", *_STEP,
                          (shortfall - F.lag(shortfall).over(w)).alias("change"))
    change = change.where(F.col("change").isNotNull() & (F.col("change") != 0))
    first_rows = (ledger.groupBy("product_code", *_STEP)
                  .agg(F.min(F.struct("reference_number", "qty")).alias("first")))
    cond = [change["product_code"] == first_rows["product_code"],
            change["transaction_date"].eqNullSafe(first_rows["transaction_date"]),
            change["sort_order"] == first_rows["sort_order"]]
    return change.join(first_rows, cond).select(
        change["product_code"], waste_label(F.col("first.reference_number"))
        .alias("reference_number"), F.col("change").alias("qty"), change["transaction_date"])


def naive_waste_events(inputs: Inputs, usable: bool = False) -> DataFrame:
    """A negative waste movement wherever the expiry balance's shortfall deepens."""
    return naive_waste_from_ledger(expiry_ledger(inputs, usable))


def naive_stock_projection(inputs: Inputs, usable: bool = False) -> DataFrame:
    """Naive waste booked as orders (sort_order 2), then the zero-floored balance."""
    waste = naive_waste_events(inputs, usable).select(
        "product_code", "reference_number", "qty", "transaction_date",
        F.lit(2).alias("sort_order"))
    rows = union_all(availability_ledger(inputs, usable), waste)
    return floored_running_total(rows).select(
        *NAIVE_WASTE_COLUMNS, F.col("running_total_v2").alias("running_total"))

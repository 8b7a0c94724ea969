"""Scenario projections: longer shelf life, delayed production, knowledge cut-offs, late rows.

Each scenario edits the three-measure ledger with column expressions and re-runs the exact
projection; comparisons are joins of per-product totals. Where only some products change
(late rows), only those products are projected again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.expressions import utc_date
from shelfscan.operators.fifo import project_steps
from shelfscan.operators.ledger import DATE_COLUMN, fifo_ledger, usable_inputs
from shelfscan.operators.reports import product_totals
from shelfscan.sources.tables import Inputs

COMPARE_COLUMNS = ["product_code", "base_missed", "base_waste", "base_stock", "whatif_missed",
                   "whatif_waste", "whatif_stock"]


def _compare(base: DataFrame, whatif: DataFrame) -> DataFrame:
    b = base.select("product_code", F.col("missed_sales_qty").alias("base_missed"),
                    F.col("waste_qty").alias("base_waste"), F.col("final_stock").alias("base_stock"))
    w = whatif.select("product_code", F.col("missed_sales_qty").alias("whatif_missed"),
                      F.col("waste_qty").alias("whatif_waste"),
                      F.col("final_stock").alias("whatif_stock"))
    return b.join(w, "product_code", "full").select(*COMPARE_COLUMNS)


def _scenario(inputs: Inputs, edit) -> DataFrame:
    ledger = fifo_ledger(inputs)
    base = product_totals(project_steps(ledger))
    whatif = product_totals(project_steps(edit(ledger)))
    return _compare(base, whatif)


def shelf_life_what_if(inputs: Inputs, extra_days: int) -> DataFrame:
    """Totals if every batch kept `extra_days` more days, next to the current totals."""
    if extra_days < 0:
        raise ValueError("extra_days must be >= 0")

    def edit(ledger: DataFrame) -> DataFrame:
        expiry = F.col("sort_order").isin(3, 4)
        return ledger.withColumn("transaction_date", F.when(
            expiry, F.date_add("transaction_date", extra_days)).otherwise(F.col("transaction_date")))

    return _scenario(inputs, edit)


def production_delay_what_if(inputs: Inputs, delay_days: int) -> DataFrame:
    """Totals if every production run (and its expiry) came `delay_days` later."""
    if delay_days < 0:
        raise ValueError("delay_days must be >= 0")

    def edit(ledger: DataFrame) -> DataFrame:
        prod = F.col("sort_order").isin(1, 4)
        return ledger.withColumn("transaction_date", F.when(
            prod, F.date_add("transaction_date", delay_days)).otherwise(F.col("transaction_date")))

    return _scenario(inputs, edit)


def known_at(inputs: Inputs, moment: dt.datetime) -> Inputs:
    """The inputs as they stood at `moment`: movement rows recorded by then, products in full."""
    ts = F.lit(moment).cast("timestamp")
    return inputs.replace(**{name: df.where(F.col("recorded_at") <= ts)
                             for name, df in inputs.movements().items()})


def projection_as_known_at(inputs: Inputs, moment: dt.datetime) -> DataFrame:
    """Per product, the FIFO totals computed from rows recorded by `moment`."""
    past = known_at(inputs, moment)
    return product_totals(project_steps(fifo_ledger(past)))


def _late(table: str):
    """Recorded on a later UTC day than the row's transaction day."""
    return utc_date(F.col("recorded_at")) > F.col(DATE_COLUMN[table])


def without_late_rows(inputs: Inputs) -> Inputs:
    """Usable inputs minus rows recorded after their transaction day."""
    u = usable_inputs(inputs)
    return u.replace(**{name: df.where(~_late(name)) for name, df in u.movements().items()})


def late_row_projection_impact(inputs: Inputs) -> DataFrame:
    """Products whose totals change because of late rows, with totals with and without them.

    Only products with late rows are projected a second time.
    """
    u = usable_inputs(inputs)
    late_counts = None
    for name, df in u.movements().items():
        c = df.where(_late(name)).groupBy("product_code").agg(F.count("*").alias("n"))
        late_counts = c if late_counts is None else late_counts.unionByName(c)
    late_counts = late_counts.groupBy("product_code").agg(F.sum("n").alias("late_rows"))
    touched = late_counts.select("product_code")

    with_all = product_totals(project_steps(
        fifo_ledger(u, usable=True).join(touched, "product_code", "left_semi")))
    reduced = without_late_rows(inputs)
    without = product_totals(project_steps(
        fifo_ledger(reduced, usable=True).join(touched, "product_code", "left_semi")))
    z = F.lit(0).cast("long")
    out = (late_counts.join(with_all.alias("a"), "product_code", "left")
           .join(without.alias("b"), "product_code", "left")
           .select("product_code", "late_rows",
                   F.coalesce(F.col("a.missed_sales_qty"), z).alias("with_missed"),
                   F.coalesce(F.col("b.missed_sales_qty"), z).alias("without_missed"),
                   F.coalesce(F.col("a.waste_qty"), z).alias("with_waste"),
                   F.coalesce(F.col("b.waste_qty"), z).alias("without_waste"),
                   F.coalesce(F.col("a.final_stock"), z).alias("with_stock"),
                   F.coalesce(F.col("b.final_stock"), z).alias("without_stock")))
    return out.where((F.col("with_missed") != F.col("without_missed"))
                     | (F.col("with_waste") != F.col("without_waste"))
                     | (F.col("with_stock") != F.col("without_stock")))

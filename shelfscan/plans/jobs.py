"""Jobs that read the planning tables, run an operator and, where asked, write a table.

Every job takes a SparkSession and the folder holding the four planning tables, and returns a
DataFrame. Parameters of parameterised reports have defaults and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators import (allocation, approx, bounds, fifo, naive, planning, promises, quality, reports,
                                 running, simulation, trace, whatif)
from shelfscan.operators.ledger import (availability_ledger, expiry_ledger, fifo_ledger,
                                        production_expiry as expiry_of_production, usable_inputs)
from shelfscan.operators.steps import stored_ledger
from shelfscan.plans.storage import write_result
from shelfscan.sources.tables import read_inputs, read_table

DEFAULT_AS_OF = dt.date(2025, 6, 30)
DEFAULT_HORIZON_DAYS = 14
DEFAULT_KNOWN_AT = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
DEFAULT_EXTRA_DAYS = 2
DEFAULT_DELAY_DAYS = 3
DEFAULT_LOT_SIZE = 10


# --- ledgers ----------------------------------------------------------------------------

def production_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable production order with its shelf life and expiry date."""
    return expiry_of_production(read_table(spark, folder, "production_orders"),
                                read_table(spark, folder, "products"))


def availability_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Signed ledger for question 1."""
    return availability_ledger(read_inputs(spark, folder))


def expiry_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Signed ledger for question 2."""
    return expiry_ledger(read_inputs(spark, folder))


def fifo_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three-measure ledger for the FIFO projection."""
    return fifo_ledger(read_inputs(spark, folder))


# --- floored balances ---------------------------------------------------------------------

def order_fulfilment_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Question 1, written as a table."""
    df = running.order_fulfilment_projection(read_inputs(spark, folder))
    return write_result(spark, df, "order_fulfilment_projection")


def expiry_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Question 2, written as a table."""
    df = running.expiry_projection(read_inputs(spark, folder))
    return write_result(spark, df, "expiry_projection")


def cumulative_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    return running.cumulative_shortfall(read_inputs(spark, folder))


# --- FIFO projection ------------------------------------------------------------------------

def fifo_stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Question 3 (exact), written as a table."""
    df = fifo.fifo_stock_projection(read_inputs(spark, folder))
    return write_result(spark, df, "fifo_stock_projection")


def _projection(spark: SparkSession, folder: str) -> DataFrame:
    return fifo.fifo_stock_projection(read_inputs(spark, folder))


def _steps(spark: SparkSession, folder: str) -> DataFrame:
    return fifo.project_steps(fifo_ledger(read_inputs(spark, folder)))


def fifo_stock_projection_capped(spark: SparkSession, folder: str) -> DataFrame:
    return bounds.fifo_stock_projection_capped(read_inputs(spark, folder))


def initial_lower_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return bounds.initial_lower_bounds(read_inputs(spark, folder))


def lower_bound_trace(spark: SparkSession, folder: str) -> DataFrame:
    return bounds.lower_bound_trace(read_inputs(spark, folder))


def final_lower_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return bounds.final_lower_bounds(read_inputs(spark, folder))


def convergence_depth(spark: SparkSession, folder: str) -> DataFrame:
    return bounds.convergence_depth(read_inputs(spark, folder))


def round_convergence_profile(spark: SparkSession, folder: str) -> DataFrame:
    return bounds.round_convergence_profile(read_inputs(spark, folder))


def capped_vs_exact_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose capped and exact projections end with different bounds."""
    ledger = stored_ledger(fifo_ledger(read_inputs(spark, folder)))
    capped = reports.product_totals(bounds.fifo_stock_projection_capped(ledger=ledger))
    exact = reports.product_totals(fifo.project_steps(ledger))
    c, e = capped.alias("c"), exact.alias("e")
    joined = c.join(e, "product_code")
    return joined.where((F.col("c.missed_sales_qty") != F.col("e.missed_sales_qty"))
                        | (F.col("c.waste_qty") != F.col("e.waste_qty"))).select(
        "product_code", F.col("c.missed_sales_qty").alias("capped_missed_sales"),
        F.col("e.missed_sales_qty").alias("exact_missed_sales"),
        F.col("c.waste_qty").alias("capped_waste"), F.col("e.waste_qty").alias("exact_waste"),
        F.col("c.final_stock").alias("capped_stock"), F.col("e.final_stock").alias("exact_stock"))


# --- naive estimate ---------------------------------------------------------------------------

def naive_waste_events(spark: SparkSession, folder: str) -> DataFrame:
    return naive.naive_waste_events(read_inputs(spark, folder))


def naive_stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    return naive.naive_stock_projection(read_inputs(spark, folder))


def naive_vs_fifo_waste_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, naive waste next to FIFO waste."""
    inputs = read_inputs(spark, folder)
    totals = reports.product_totals(fifo.project_steps(fifo_ledger(inputs)))
    nv = naive.naive_waste_events(inputs).groupBy("product_code").agg(
        (-F.sum("qty")).alias("naive_waste"))
    z = F.lit(0).cast("long")
    return totals.join(nv, "product_code", "left").select(
        "product_code", F.coalesce("naive_waste", z).alias("naive_waste"),
        F.col("waste_qty").alias("fifo_waste"),
        (F.col("waste_qty") - F.coalesce("naive_waste", z)).alias("gap"))


# --- reports ----------------------------------------------------------------------------------

def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per product FIFO totals, written as a table."""
    df = reports.product_totals(_steps(spark, folder))
    return write_result(spark, df, "product_totals")


def top_waste_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_waste_products(reports.product_totals(_steps(spark, folder)))


def worst_fill_rate_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_fill_rate_products(reports.product_totals(_steps(spark, folder)))


def daily_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_stock_position(_steps(spark, folder))


def monthly_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_product_summary(_steps(spark, folder))


def daily_network_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_network_totals(_steps(spark, folder))


def first_stockout_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_stockout_date(_steps(spark, folder))


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stockout_periods(_projection(spark, folder))


def stock_as_of_date(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.stock_as_of_date(_steps(spark, folder), as_of)


def upcoming_stockouts(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                       horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    return reports.upcoming_stockouts(_steps(spark, folder), as_of, horizon_days)


def upcoming_waste(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                   horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    return reports.upcoming_waste(_projection(spark, folder), as_of, horizon_days)


def waste_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.waste_by_batch(_projection(spark, folder))


def batch_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock batch or production run: units sold, wasted and left at the projection's end."""
    return allocation.batch_sell_through(_projection(spark, folder))


def sold_stock_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the distribution of units sold over their age in days when sold."""
    return trace.sold_stock_age(trace.units_sold(fifo_ledger(read_inputs(spark, folder), received_date=True)))


def stock_age_on_hand(spark: SparkSession, folder: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per product, units on hand at the end of `as_of` by age in days."""
    return trace.stock_age_on_hand(fifo_ledger(read_inputs(spark, folder), received_date=True), as_of)


def sell_through_by_shelf_life(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-through and waste rate of batches grouped by their product's shelf life."""
    inputs = read_inputs(spark, folder)
    per_batch = allocation.batch_sell_through(fifo.fifo_stock_projection(inputs))
    return allocation.sell_through_by_shelf_life(per_batch, inputs.products)


def order_fill_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_fill_status(_projection(spark, folder))


def product_stock_report(spark: SparkSession, folder: str,
                         product_code: str | None = None) -> DataFrame:
    """One product's projection in timeline order; by default the busiest product.

    Only that product's rows are read and projected: each product's projection depends on its
    own rows alone.
    """
    inputs = read_inputs(spark, folder)
    if product_code is None:
        top = reports.longest_timelines(fifo_ledger(inputs), 1).first()
        product_code = top["product_code"] if top else ""
    one = inputs.for_product(product_code)
    return reports.product_stock_report(fifo.fifo_stock_projection(one), product_code)


def longest_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.longest_timelines(fifo_ledger(read_inputs(spark, folder)))


def daily_demand_supply(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_demand_supply(fifo_ledger(read_inputs(spark, folder)))


def demand_supply_gap_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.demand_supply_gap_by_product(availability_ledger(read_inputs(spark, folder)))


def projection_invariant_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per product balance-law flags; fails the run if any flag is false."""
    checks = reports.projection_invariants(_projection(spark, folder))
    checks = write_result(spark, checks, "projection_invariant_check")
    reports.assert_invariants(checks)
    return checks


# --- planning -----------------------------------------------------------------------------------

def available_to_promise(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and day, the units that a new order could take without harm to others."""
    return planning.available_to_promise(_steps(spark, folder))


def production_proposals(spark: SparkSession, folder: str, lot_size: int = DEFAULT_LOT_SIZE) -> DataFrame:
    """The extra production runs with which every customer order could be filled."""
    inputs = read_inputs(spark, folder)
    return simulation.production_proposals(fifo_ledger(inputs), inputs.products, lot_size)


def backorder_delivery_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer order line, the day it would be complete if unmet units waited for supply."""
    return planning.backorder_delivery_dates(fifo_ledger(read_inputs(spark, folder)))


def batch_waste_risk(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per batch on hand at the end of `as_of`, days left and the units that will be wasted."""
    return planning.batch_waste_risk(fifo_ledger(read_inputs(spark, folder), received_date=True), as_of)


def freshest_first_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, missed sales and waste if customers always took the freshest goods."""
    ledger = fifo_ledger(read_inputs(spark, folder), received_date=True)
    return simulation.freshest_first_what_if(ledger, reports.product_totals(fifo.project_steps(ledger)))


def batch_order_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Which batch each customer order line was served from, to find the customers of a faulty batch."""
    return trace.batch_order_trace(fifo_ledger(read_inputs(spark, folder), received_date=True))


def order_promises(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer order line, the units that can be promised for certain when it is booked."""
    inputs = usable_inputs(read_inputs(spark, folder))
    return promises.order_promises(fifo_ledger(inputs, usable=True), inputs.customer_orders)


def production_cut_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """By how much each planned production run can shrink without one more missed sale."""
    return simulation.production_cut_proposals(fifo_ledger(read_inputs(spark, folder), received_date=True))


# --- approximate statistics -------------------------------------------------------------------

def approx_daily_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_demand_quantiles(read_table(spark, folder, "customer_orders"))


def approx_waste_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_waste_rate_percentiles(reports.product_totals(_steps(spark, folder)))


def approx_distinct_products_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_products_per_day(read_table(spark, folder, "customer_orders"))


# --- data quality -----------------------------------------------------------------------------

def movement_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable rows with their reason, written as a table."""
    df = quality.movement_quarantine(read_inputs(spark, folder))
    return write_result(spark, df, "movement_quarantine")


def movement_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.movement_quality_summary(read_inputs(spark, folder))


def unknown_product_movements(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_product_movements(read_inputs(spark, folder))


def duplicate_movement_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_movement_rows(read_inputs(spark, folder))


def reference_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reference_conflicts(read_inputs(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(read_inputs(spark, folder))


def products_without_movements(spark: SparkSession, folder: str) -> DataFrame:
    return quality.products_without_movements(read_inputs(spark, folder))


# --- scenarios --------------------------------------------------------------------------------

def shelf_life_what_if(spark: SparkSession, folder: str,
                       extra_days: int = DEFAULT_EXTRA_DAYS) -> DataFrame:
    return whatif.shelf_life_what_if(read_inputs(spark, folder), extra_days)


def production_delay_what_if(spark: SparkSession, folder: str,
                             delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    return whatif.production_delay_what_if(read_inputs(spark, folder), delay_days)


def projection_as_known_at(spark: SparkSession, folder: str,
                           known_at: dt.datetime = DEFAULT_KNOWN_AT) -> DataFrame:
    return whatif.projection_as_known_at(read_inputs(spark, folder), known_at)


def late_row_projection_impact(spark: SparkSession, folder: str) -> DataFrame:
    return whatif.late_row_projection_impact(read_inputs(spark, folder))

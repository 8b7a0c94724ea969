"""Floored balances, the FIFO projection, the bound iteration and the naive estimate on a
published sample timeline and on edge cases."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from builders import cupcake_inputs, d, make_inputs, timeline
from fifo_reference import iterate_bounds, step_key
from shelfscan.operators import fifo, naive, reports
from shelfscan.operators.ledger import fifo_ledger


def test_fifo_sample_timeline(spark):
    df = fifo.fifo_stock_projection(cupcake_inputs(spark))
    got = timeline(df, "reference_number", "rt_missed_sales", "rt_waste", "stock")
    assert len(got) == 28
    assert got[0] == ("24G25A", 0, 0, 12)
    assert got[6] == ("c#126", 9, 0, 0)
    assert got[15] == ("WASTE po#83", 45, 15, 0)
    assert got[-1] == ("c#159", 84, 70, 0)
    first = df.orderBy(F.col("transaction_date"), "sort_order").first()
    assert first["missed_sales_qty"] is None and first["sold_qty"] is None


def test_rows_without_product_code_change_nothing_else(spark):
    stock = [("x", "b1", 10, d("2024-01-01"), d("2024-01-05"))]
    orders = [("x", "o1", 6, d("2024-01-02"))]
    lost = [(None, f"o{i}", 1, d("2024-01-02")) for i in range(50)]
    alone = fifo.fifo_stock_projection(make_inputs(spark, stock=stock, orders=orders))
    among = fifo.fifo_stock_projection(make_inputs(spark, stock=stock, orders=orders + lost))
    assert sorted(map(tuple, among.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str)
    assert alone.count() == 3


def random_inputs(spark, seed):
    """Made-up products with tied, undated and out-of-order batches."""
    rng = random.Random(seed)

    def day(n):
        return d("2024-01-01") + dt.timedelta(days=n)

    products = [(f"p{i}", "made up", rng.choice([0, 2, 5, None])) for i in range(30)]
    stock, production, orders = [], [], []
    for code, _, _ in products:
        for _ in range(rng.randint(0, 25)):
            made, qty, ref = rng.randint(0, 12), rng.randint(1, 9), f"r{rng.randint(0, 6)}"
            kind = rng.randrange(4)
            if kind == 0:
                expires = rng.choice([None, day(made + rng.randint(0, 5))])
                stock.append((code, ref, qty, day(made), expires))
            elif kind == 1:
                production.append((code, ref, qty, day(made)))
            else:
                orders.append((code, ref, qty, day(made)))
    return make_inputs(spark, products, stock, production, orders)


def expected_bounds(inputs, rounds=None):
    """(product, step) to the cumulative values that iterating the two equations gives."""
    ledger = {}
    for row in fifo_ledger(inputs).collect():
        ledger.setdefault(row["product_code"], []).append(row.asDict())
    return {(code, key): values for code, rows in ledger.items()
            for key, values in iterate_bounds(rows, rounds)[0].items()}


def test_random_ledgers_match_the_iterated_bounds(spark):
    inputs = random_inputs(spark, 12)
    expected = expected_bounds(inputs)
    found = fifo.fifo_stock_projection(inputs).collect()
    assert len(found) == fifo_ledger(inputs).count()
    for row in found:
        values = tuple(row[c] for c in ("rt_produced", "rt_ordered", "rt_potential_waste",
                                        "rt_missed_sales", "rt_waste"))
        assert values == expected[row["product_code"], step_key(row.asDict())]


def _cap_case(spark):
    orders = [("x", f"c{k}", 1, d(f"2024-01-{1 + 2 * k:02d}")) for k in range(6)]
    stock = [("x", f"b{k}", 1, d(f"2024-01-{2 + 2 * k:02d}"), d(f"2024-01-{2 + 2 * k:02d}"))
             for k in range(6)]
    return make_inputs(spark, stock=stock, orders=orders)


def test_unknown_product_expiry_sorts_last(spark):
    inputs = make_inputs(spark, production=[("x", "po", 5, d("2024-01-01"))],
                         orders=[("x", "c", 2, d("2024-01-02"))])
    got = timeline(fifo.fifo_stock_projection(inputs), "transaction_date", "rt_sold", "rt_waste")
    assert got[-1] == (None, 2, 3)


def test_naive_waste_and_stock(spark):
    inputs = cupcake_inputs(spark)
    waste = naive.naive_waste_events(inputs)
    assert sorted(tuple(r) for r in waste.select("reference_number", "qty",
                                                 "transaction_date").collect()) == [
        ("WASTE po#82", -18, d("2024-08-25")), ("WASTE po#95", -7, d("2024-08-30"))]
    stock = naive.naive_stock_projection(inputs)
    assert [r[0] for r in timeline(stock.withColumn("sort_order", F.when(
        F.col("reference_number").startswith("WASTE"), 2).when(F.col("qty") > 0, 0)
        .otherwise(1)), "running_total")] == [
        12, 4, 1, 21, 6, 0, 20, 14, 0, 0, 20, 15, 35, 75, 85, 73, 55, 52, 45, 40, 32, 8, 6]


def test_projection_laws_on_tables(spark, data_dir):
    from shelfscan.operators.reports import assert_invariants, projection_invariants
    from shelfscan.sources.tables import read_inputs
    proj = fifo.fifo_stock_projection(read_inputs(spark, f"{data_dir}/sf0.001"))
    assert_invariants(projection_invariants(proj))
    assert proj.count() == fifo_ledger(read_inputs(spark, f"{data_dir}/sf0.001")).count()


def test_plan_has_no_row_at_a_time_python(spark, data_dir):
    from shelfscan.sources.tables import read_inputs
    proj = fifo.fifo_stock_projection(read_inputs(spark, f"{data_dir}/sf0.001"))
    plan = proj._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "MapInPandas" in plan


def test_one_product_projection_equals_filtered_projection(spark):
    stock = [("x", "b1", 10, d("2024-01-01"), d("2024-01-05")),
             ("y", "b2", 4, d("2024-01-01"), d("2024-01-03"))]
    orders = [("x", "o1", 6, d("2024-01-02")), ("y", "o2", 9, d("2024-01-02")),
              ("x", "o3", 7, d("2024-01-06"))]
    inputs = make_inputs(spark, products=[("x", "ex", 4), ("y", "why", 2)], stock=stock,
                         orders=orders)
    cols = ["reference_number", "sold_qty", "missed_sales_qty", "waste_qty", "stock"]
    alone = fifo.fifo_stock_projection(inputs.for_product("x"))
    together = fifo.fifo_stock_projection(inputs).where(F.col("product_code") == "x")
    assert timeline(alone, *cols) == timeline(together, *cols)
    assert alone.select("product_code").distinct().collect()[0][0] == "x"


def random_inputs(spark, seed):
    """Invented movements of three products, one without a shelf life, with ties and zero quantities."""
    draw = random.Random(seed)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=draw.randrange(12))
    products = [("a", None, 3), ("b", None, None), ("c", None, 0)]
    stock = [(draw.choice("abc"), f"b{draw.randrange(9)}", draw.randrange(9), dt.date(2024, 1, 1),
              draw.choice([None, dt.date(2024, 1, 4)])) for _ in range(25)]
    production = [(draw.choice("abbc"), f"p{draw.randrange(40)}", draw.randrange(12), day()) for _ in range(90)]
    orders = [(draw.choice("abc"), f"o{draw.randrange(60)}", draw.randrange(9), day()) for _ in range(120)]
    return make_inputs(spark, products, stock, production, orders)


def test_steps_give_the_totals_of_rows(spark):
    ledger = fifo_ledger(random_inputs(spark, 9))
    rows, solved = fifo.project_ledger(ledger), fifo.project_steps(ledger)
    for report in (reports.product_totals, reports.daily_stock_position, reports.monthly_product_summary,
                   reports.daily_network_totals, reports.first_stockout_date,
                   lambda p: reports.stock_as_of_date(p, d("2024-01-06")),
                   lambda p: reports.upcoming_stockouts(p, d("2024-01-03"), 5)):
        assert sorted(map(tuple, report(rows).collect()), key=str) == sorted(map(tuple, report(solved).collect()), key=str)


def test_stockout_periods_follow_the_rows(spark):
    rows = [r.asDict() for r in fifo.fifo_stock_projection(random_inputs(spark, 10)).collect()]
    expected = []
    for product in "abc":
        own = sorted((r for r in rows if r["product_code"] == product), key=lambda r: (
            *step_key(r)[:1], r["transaction_date"] or dt.date.max, r["sort_order"], r["reference_number"]))
        number, inside = 0, False
        for r in own:
            missed = r["rt_missed_sales"] if r["missed_sales_qty"] is None else r["missed_sales_qty"]
            if r["stock"] == 0 and inside:
                last = expected[-1]
                expected[-1] = (*last[:3], r["transaction_date"], last[4] + 1, last[5] + missed)
            elif r["stock"] == 0:
                number += 1
                expected.append((product, number, r["transaction_date"], r["transaction_date"], 1, missed))
            inside = r["stock"] == 0
    found = reports.stockout_periods(fifo.fifo_stock_projection(random_inputs(spark, 10))).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)

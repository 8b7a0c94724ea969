"""The one-pass FIFO scan against hand-worked values and a brute-force fixed point."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd

from fifo_reference import iterate_bounds, step_key
from shelfscan.operators import fifo_kernel

D0 = dt.date(2024, 7, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def ledger_frame(rows):
    pdf = pd.DataFrame(rows, columns=["product_code", "reference_number", "produced_qty",
                                      "ordered_qty", "potential_waste_qty", "transaction_date",
                                      "sort_order"])
    pdf["day_key"] = [fifo_kernel.NO_DAY if d is None else (d - dt.date(1970, 1, 1)).days
                      for d in pdf["transaction_date"]]
    pdf["measure"] = pdf["produced_qty"] + pdf["ordered_qty"] + pdf["potential_waste_qty"]
    return pdf.sort_values(["product_code", "day_key", "sort_order", "reference_number",
                            "measure"], kind="stable").reset_index(drop=True)


def run_kernel(pdf, batch=7):
    batches = [pdf.iloc[i:i + batch].reset_index(drop=True) for i in range(0, len(pdf), batch)]
    cols = ["product_code", "reference_number", "sort_order", "transaction_date",
            "produced_qty", "ordered_qty", "potential_waste_qty", "sold_qty",
            "missed_sales_qty", "waste_qty", "rt_produced", "rt_ordered", "rt_potential_waste",
            "rt_sold", "rt_missed_sales", "rt_waste", "stock"]
    outs = list(fifo_kernel.scan_partition(iter(batches), cols))
    return pd.concat(outs, ignore_index=True) if outs else pd.DataFrame(columns=cols)


def batch_row(code, ref, qty, made, expires, production=False):
    so = 1 if production else 0
    return [(code, ref, qty, 0, 0, made, so), (code, "WASTE " + ref, 0, 0, qty, expires, so + 3)]


def order_row(code, ref, qty, when):
    return (code, ref, 0, qty, 0, when, 2)


def test_tied_orders_share_values_and_smaller_counts_first():
    rows = batch_row("x", "b1", 10, day(1), day(9)) + [order_row("x", "a", 4, day(2)),
                                                      order_row("x", "a", 8, day(2))]
    out = run_kernel(ledger_frame(rows))
    orders = out[out.sort_order == 2].reset_index(drop=True)
    assert list(orders.rt_missed_sales) == [2, 2]
    assert list(orders.ordered_qty) == [4, 8]
    assert list(orders.missed_sales_qty) == [2, 0]


def test_zero_shelf_life_sells_then_wastes():
    rows = batch_row("x", "b", 5, day(1), day(1)) + [order_row("x", "c", 3, day(1))]
    out = run_kernel(ledger_frame(rows))
    last = out.iloc[-1]
    assert (last.rt_sold, last.rt_waste, last.stock) == (3, 2, 0)


def test_order_first_has_null_deltas():
    out = run_kernel(ledger_frame([order_row("x", "c", 4, day(1))]))
    assert pd.isna(out.missed_sales_qty[0]) and pd.isna(out.sold_qty[0])
    assert out.rt_missed_sales[0] == 4 and out.stock[0] == 0


def test_cap_case_is_exact():
    rows = []
    for k in range(6):
        rows.append(order_row("x", f"c{k}", 1, day(1 + 2 * k)))
        rows += batch_row("x", f"b{k}", 1, day(2 + 2 * k), day(2 + 2 * k))
    out = run_kernel(ledger_frame(rows))
    last = out.iloc[-1]
    assert (last.rt_missed_sales, last.rt_waste, last.stock) == (6, 6, 0)


def test_unknown_expiry_sorts_last():
    rows = [("x", "po", 5, 0, 0, day(1), 1), ("x", "WASTE po", 0, 0, 5, None, 4),
            order_row("x", "c", 2, day(2))]
    out = run_kernel(ledger_frame(rows))
    assert out.transaction_date.iloc[-1] is None
    assert out.rt_sold.iloc[-1] == 2 and out.rt_waste.iloc[-1] == 3


def test_text_order_serves_c10_first():
    rows = batch_row("x", "b", 5, day(1), day(9)) + [order_row("x", "c#9", 5, day(2)),
                                                     order_row("x", "c#10", 5, day(2))]
    out = run_kernel(ledger_frame(rows)).set_index("reference_number")
    assert out.loc["c#10", "sold_qty"] == 5 and out.loc["c#9", "missed_sales_qty"] == 5


def test_out_of_order_expiry_is_cumulative():
    rows = (batch_row("x", "b1", 10, day(1), day(10)) + batch_row("x", "b2", 10, day(3), day(4))
            + [order_row("x", "c1", 10, day(2)), order_row("x", "c2", 10, day(5))])
    last = run_kernel(ledger_frame(rows)).iloc[-1]
    assert (last.rt_sold, last.rt_waste) == (20, 0)


def random_rows(rng, products=6, events=40):
    rows = []
    for pi in range(products):
        code = f"P{pi}"
        for k in range(rng.randint(1, events)):
            kind = rng.random()
            d = day(rng.randint(0, 30))
            if kind < 0.35:
                life = rng.randint(0, 8)
                rows += batch_row(code, f"b{k}", rng.randint(0, 20), d,
                                  None if rng.random() < 0.05 else d + dt.timedelta(days=life),
                                  production=rng.random() < 0.6)
            else:
                ref = f"c{rng.randint(0, 12)}"  # repeated references make ties
                rows.append(order_row(code, ref, rng.randint(0, 15), d))
    return rows


def test_random_ledgers_match_fixed_point():
    rng = random.Random(7)
    for trial in range(150):
        rows = random_rows(rng)
        pdf = ledger_frame(rows)
        out = run_kernel(pdf, batch=rng.randint(1, 30))
        assert len(out) == len(pdf)
        for code, grp in out.groupby("product_code"):
            src = [r for r in (dict(zip(pdf.columns, t)) for t in pdf.itertuples(index=False))
                   if r["product_code"] == code]
            expect, _ = iterate_bounds(src)
            for r in grp.to_dict("records"):
                p, o, e, m, w = expect[step_key(r)]
                assert (r["rt_produced"], r["rt_ordered"], r["rt_potential_waste"]) == (p, o, e)
                assert (r["rt_missed_sales"], r["rt_waste"]) == (m, w), (trial, code, r)
                assert r["stock"] == p - o + m - w >= 0

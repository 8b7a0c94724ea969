"""Batch sell-through next to the projection, and values carried along a split timeline."""

from __future__ import annotations

from collections import defaultdict

import pytest

from builders import d, make_inputs
from shelfscan.operators import allocation, fifo
from shelfscan.operators.sweep import carry_forward


def test_carry_forward_across_chunks(spark):
    rows = [("k", i, i * 10 if i % 4 == 0 else None) for i in range(1, 30)]
    rows += [("j", i, None if i < 3 else -i) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "key string, pos int, v int")
    got = {(r.key, r.pos): r.v
           for r in carry_forward(df, "key", ["pos"], ["v"], rows_per_chunk=4).collect()}
    expected = {}
    last = {}
    for key, pos, v in sorted(rows):
        if v is not None:
            last[key] = v
        expected[(key, pos)] = last.get(key)
    assert got == expected


def test_waste_belongs_to_the_batch_that_expires(spark):
    # The older batch has no expiry date; the newer one expires before anything is sold.
    stock = [("a", "old", 10, d("2024-01-01"), None),
             ("a", "new", 10, d("2024-01-02"), d("2024-01-04"))]
    inputs = make_inputs(spark, products=[("a", "apple", 3)], stock=stock,
                         orders=[("a", "o1", 6, d("2024-01-06"))])
    per_batch = allocation.batch_sell_through(fifo.fifo_stock_projection(inputs))
    assert {(r.reference_number, r.sold_qty, r.wasted_qty, r.on_hand_qty)
            for r in per_batch.collect()} == {("old", 6, 0, 4), ("new", 0, 10, 0)}


def test_batches_agree_with_the_projection_on_odd_tables(spark, data_dir):
    """On tables with NULLs, repeated rows and repeated keys, units sold add up to the product's and
    waste equals that of the dated expiries."""
    from shelfscan.operators import reports
    from shelfscan.sources.tables import read_inputs

    proj = fifo.fifo_stock_projection(read_inputs(spark, f"{data_dir}/odd"))
    rows = allocation.batch_sell_through(proj).collect()
    assert all(min(r.sold_qty, r.wasted_qty, r.on_hand_qty) >= 0 for r in rows)
    sold, wasted, expired = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sold[r.product_code] += r.sold_qty
        if r.wasted_qty:
            wasted[(r.product_code, r.reference_number, r.source.split("_")[0])] += r.wasted_qty
    for r in reports.waste_by_batch(proj).where("expiration_date IS NOT NULL").collect():
        expired[(r.product_code, r.batch_reference, r.source)] += r.waste_qty
    assert wasted == expired
    totals = reports.product_totals(proj).where("produced_qty > 0").collect()
    assert sold == {r.product_code: r.sold_qty for r in totals}


def test_sell_through_by_shelf_life_adds_up_batches(spark):
    # Two products share a shelf life, one has its own, and one is missing from products.
    stock = [("a", "s1", 5, d("2024-01-01"), d("2024-01-04")),
             ("b", "t1", 7, d("2024-01-01"), d("2024-01-03")),
             ("c", "u1", 3, d("2024-01-01"), None),
             ("z", "v1", 2, d("2024-01-01"), None)]
    orders = [("a", "o1", 3, d("2024-01-02")), ("b", "o2", 9, d("2024-01-02")),
              ("c", "o3", 1, d("2024-01-05")), ("z", "o4", 1, d("2024-01-02"))]
    products = [("a", "apple", 3), ("b", "bread", 3), ("c", "cake", 9)]
    inputs = make_inputs(spark, products=products, stock=stock, orders=orders)
    per_batch = allocation.batch_sell_through(fifo.fifo_stock_projection(inputs))
    shelf = {"a": 3, "b": 3, "c": 9}
    expected = defaultdict(lambda: {"products": set(), "batches": 0, "received": 0,
                                    "sold": 0, "wasted": 0, "on_hand": 0})
    for r in per_batch.collect():
        e = expected[shelf.get(r.product_code)]
        e["products"].add(r.product_code)
        e["batches"] += 1
        e["received"] += r.received_qty
        e["sold"] += r.sold_qty
        e["wasted"] += r.wasted_qty
        e["on_hand"] += r.on_hand_qty
    got = allocation.sell_through_by_shelf_life(per_batch, inputs.products).collect()
    assert [r.shelf_life_days for r in got] == [3, 9, None]
    for r in got:
        e = expected[r.shelf_life_days]
        assert (r.products, r.batches, r.received_qty, r.sold_qty, r.wasted_qty,
                r.on_hand_qty) == (len(e["products"]), e["batches"], e["received"], e["sold"],
                                   e["wasted"], e["on_hand"])
        assert r.sell_through == pytest.approx(e["sold"] / e["received"])
        assert r.waste_rate == pytest.approx(e["wasted"] / e["received"])

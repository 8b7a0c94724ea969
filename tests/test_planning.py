"""Planning reports against plain simulations, on invented movements and on tables with odd rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from builders import make_inputs
from shelfscan.operators import fifo, planning, reports, simulation
from shelfscan.operators.ledger import fifo_ledger
from shelfscan.sources.tables import read_inputs

START = dt.date(2024, 1, 1)
LIVES = {"a": 2, "b": None, "c": 0, "d": 4}


@pytest.fixture(scope="module")
def inputs(spark):
    draw = random.Random(12)
    day = lambda: START + dt.timedelta(days=draw.randrange(15))
    stock = [(draw.choice("abcd"), f"b{draw.randrange(9)}", draw.randrange(9), START,
              draw.choice([None, START + dt.timedelta(days=draw.randrange(6))])) for _ in range(16)]
    production = [(draw.choice("abcd"), f"p{draw.randrange(60)}", draw.randrange(14), day()) for _ in range(70)]
    orders = [(draw.choice("abcd"), f"o{draw.randrange(70)}", draw.randrange(8), day()) for _ in range(100)]
    return make_inputs(spark, [(p, None, life) for p, life in LIVES.items()], stock, production, orders)


@pytest.fixture(scope="module")
def ledger(inputs):
    return fifo_ledger(inputs, received_date=True).persist()


def by_product(ledger):
    rows = defaultdict(list)
    for r in ledger.collect():
        rows[r["product_code"]].append(r.asDict())
    return rows


def project(rows):
    """Missed units, and per row in order the stock and waste, by the two-sided rule row after row."""
    rows = sorted(rows, key=lambda r: (r["transaction_date"] or dt.date.max, r["sort_order"], r["reference_number"],
                                       r["produced_qty"] + r["ordered_qty"] + r["potential_waste_qty"]))
    stock = alive = missed = 0
    for r in rows:
        stock += r["produced_qty"] - r["ordered_qty"]
        alive += r["produced_qty"] - r["potential_waste_qty"]
        missed += max(0, -stock)
        stock = min(max(0, stock), alive)
    return missed


def order(day, qty):
    return {"transaction_date": day, "sort_order": 2, "reference_number": "new", "produced_qty": 0,
            "ordered_qty": qty, "potential_waste_qty": 0}


def test_one_more_unit_than_promised_is_missed(ledger):
    rows = by_product(ledger)
    found = planning.available_to_promise(fifo.project_steps(ledger)).collect()
    assert {(r[0], r[1]) for r in found} == {
        (p, r["transaction_date"]) for p, own in rows.items() for r in own if r["transaction_date"]}
    for product, day, qty in found:
        assert qty >= 0 and project([*rows[product], order(day, qty)]) == project(rows[product])
        assert project([*rows[product], order(day, qty + 1)]) > project(rows[product])


@pytest.mark.parametrize("lot_size", [1, 7])
def test_proposed_runs_fill_all_orders(ledger, inputs, lot_size):
    rows = by_product(ledger)
    runs = simulation.production_proposals(ledger, inputs.products, lot_size).orderBy("production_date").collect()
    assert runs and len({r[:2] for r in runs}) == len(runs)
    for product, day, qty, missed, expiry in runs:
        assert qty % lot_size == 0 and 0 <= qty - missed < lot_size
        assert expiry == (None if LIVES[product] is None else day + dt.timedelta(days=LIVES[product]))
        until = [r for r in rows[product] if r["transaction_date"] and r["transaction_date"] <= day]
        assert project(until) == missed
        none = {"reference_number": "run", "produced_qty": 0, "ordered_qty": 0, "potential_waste_qty": 0}
        rows[product] += [{**none, "transaction_date": day, "sort_order": 1, "produced_qty": qty},
                          {**none, "transaction_date": expiry, "sort_order": 4, "potential_waste_qty": qty}]
    assert all(project(own) == 0 for own in rows.values())


def queue(rows):
    """Each order line's units by day, if what can't be delivered waits in line."""
    produced = ordered = expired = wasted = delivered = 0
    lines, by_day = [], {}
    for r in sorted(rows, key=lambda r: (r["transaction_date"] or dt.date.max, r["sort_order"], r["reference_number"],
                                         r["ordered_qty"])):
        produced += r["produced_qty"]
        ordered += r["ordered_qty"]
        expired += r["potential_waste_qty"]
        delivered = min(ordered, produced - wasted)
        wasted = max(wasted, expired - delivered)
        by_day[r["transaction_date"] or dt.date.max] = delivered
        if r["sort_order"] == 2:
            lines.append((r["reference_number"], r["transaction_date"], r["ordered_qty"], ordered))
    for reference, day, qty, last in lines:
        done = [d for d, units in sorted(by_day.items()) if d >= day and units >= last]
        complete = day if qty == 0 else done[0] if done else None
        part = [max(0, min(qty, units - last + qty)) for units in (by_day[day], delivered)]
        yield reference, day, qty, *part, complete, None if complete is None else (complete - day).days


def test_back_orders_wait_in_line(ledger):
    expected = [(p, *line) for p, own in by_product(ledger).items() for line in queue(own)]
    found = planning.backorder_delivery_dates(ledger).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert any(r["days_late"] for r in found) and any(r["completed_date"] is None for r in found)


def check_risk(ledger, as_of):
    found = planning.batch_waste_risk(ledger, as_of).collect()
    stock = {r["product_code"]: r["stock"] for r in reports.stock_as_of_date(fifo.project_steps(ledger), as_of).collect()}
    held = defaultdict(int)
    for r in found:
        held[r["product_code"]] += r["on_hand_qty"]
        assert (r["days_left"] is None) == (r["expected_waste_qty"] is None) == (r["expiration_date"] is None)
        assert r["days_left"] is None or r["days_left"] >= 1 and 0 <= r["expected_waste_qty"] <= r["on_hand_qty"]
    assert dict(held) == {p: s for p, s in stock.items() if s}
    return found


def test_batches_at_risk_add_up_to_the_stock(ledger):
    rows = by_product(ledger)
    as_of = START + dt.timedelta(days=5)
    expected = []
    stock = {r["product_code"]: r["stock"] for r in reports.stock_as_of_date(fifo.project_steps(ledger), as_of).collect()}
    for product, own in rows.items():
        left = stock.get(product, 0)
        batches = [r for r in own if r["sort_order"] > 2 and r["received_date"] <= as_of]
        for r in sorted(batches, key=lambda r: (r["transaction_date"] or dt.date.max, r["sort_order"], r["reference_number"],
                                                r["potential_waste_qty"]), reverse=True):
            here = min(left, r["potential_waste_qty"])
            left -= here
            if here:
                expected.append((product, r["reference_number"][6:], r["transaction_date"], here))
    found = check_risk(ledger, as_of)
    assert sorted(((r[0], r[1], r[3], r[5]) for r in found), key=str) == sorted(expected, key=str)


def test_freshest_goods_go_first(ledger):
    rows = by_product(ledger)
    totals = reports.product_totals(fifo.project_steps(ledger))
    found = {r["product_code"]: r for r in simulation.freshest_first_what_if(ledger, totals).collect()}
    for product, own in rows.items():
        batches = [[r["received_date"], r["transaction_date"] or dt.date.max, r["potential_waste_qty"]]
                   for r in own if r["sort_order"] > 2]
        missed = 0
        for r in sorted((r for r in own if r["sort_order"] == 2), key=lambda r: r["transaction_date"]):
            wanted = r["ordered_qty"]
            for b in sorted(batches, key=lambda b: b[:2], reverse=True):
                if b[0] <= r["transaction_date"] <= b[1]:
                    taken = min(wanted, b[2])
                    wanted, b[2] = wanted - taken, b[2] - taken
            missed += wanted
        r = found[product]
        assert (r["whatif_missed"], r["whatif_waste"]) == (missed, sum(b[2] for b in batches))
        assert r["base_missed"] == project(own) and r["whatif_missed"] >= r["base_missed"]
        assert r["whatif_missed"] - r["base_missed"] == r["whatif_waste"] - r["base_waste"]


def test_reports_on_tables_with_odd_rows(spark, data_dir):
    ledger = fifo_ledger(read_inputs(spark, f"{data_dir}/odd"), received_date=True)
    check_risk(ledger, dt.date(2025, 6, 30))
    days = reports.daily_stock_position(fifo.project_steps(ledger))
    promised = planning.available_to_promise(fifo.project_steps(ledger)).join(days, ["product_code", "transaction_date"])
    assert promised.count() == days.count()
    assert promised.where("available_qty < 0 or available_qty > closing_stock + waste_qty").isEmpty()

"""Traced batches, order promises and production cuts against row-by-row simulations on invented movements."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from builders import T0, cupcake_inputs, d, make_inputs
from shelfscan.operators import fifo, promises, reports, simulation, steps, trace
from shelfscan.operators.ledger import fifo_ledger, usable_inputs
from shelfscan.sources.tables import read_inputs
from test_planning import by_product, project

START = dt.date(2024, 1, 1)
LIVES = {"a": 2, "b": None, "c": 0, "d": 4}


@pytest.fixture(scope="module")
def inputs(spark):
    draw = random.Random(5)
    day = lambda: START + dt.timedelta(days=draw.randrange(15))
    stock = [(draw.choice("abcde"), f"b{draw.randrange(9)}", draw.randrange(9), START,
              draw.choice([None, START + dt.timedelta(days=draw.randrange(6))])) for _ in range(20)]
    production = [(draw.choice("abcde"), f"p{draw.randrange(60)}", draw.randrange(14), day()) for _ in range(80)]
    orders = [(draw.choice("abcdef"), f"o{draw.randrange(70)}", draw.randrange(8), day(),
               T0 + dt.timedelta(hours=draw.randrange(60))) for _ in range(140)]
    made = make_inputs(spark, [(p, None, life) for p, life in LIVES.items()], stock, production, orders)
    return usable_inputs(made)


@pytest.fixture(scope="module")
def ledger(inputs):
    return fifo_ledger(inputs, usable=True, received_date=True).persist()


def serve(rows):
    """Deliveries of one product: batches in order of use, orders in order of service."""
    batches = sorted(([r["received_date"], r["transaction_date"] or dt.date.max, r["sort_order"], r["reference_number"][6:],
                       r["potential_waste_qty"]] for r in rows if r["sort_order"] > 2))
    for r in sorted((r for r in rows if r["sort_order"] == 2),
                    key=lambda r: (r["transaction_date"], r["reference_number"], r["ordered_qty"])):
        day, wanted = r["transaction_date"], r["ordered_qty"]
        for b in batches:
            if b[0] <= day <= b[1] and min(wanted, b[4]):
                taken = min(wanted, b[4])
                wanted, b[4] = wanted - taken, b[4] - taken
                yield (b[3], "stock" if b[2] == 3 else "production", b[0], None if b[1] == dt.date.max else b[1],
                       r["reference_number"], day, taken)


@pytest.mark.parametrize("rows_per_chunk", [5, 1_000_000])
def test_each_delivery_is_traced_to_its_batch(ledger, rows_per_chunk):
    expected = Counter((p, *row) for p, own in by_product(ledger).items() for row in serve(own))
    assert Counter(map(tuple, trace.batch_order_trace(ledger, rows_per_chunk).collect())) == expected


def test_deliveries_of_busy_products_are_traced_in_chunks(ledger, monkeypatch):
    monkeypatch.setattr(steps, "ROWS_PER_SLICE", 40)
    assert 0 < ledger.groupBy("product_code").count().where("count > 60").count() < 6
    expected = Counter((p, *row) for p, own in by_product(ledger).items() for row in serve(own))
    assert Counter(map(tuple, trace.batch_order_trace(ledger, 5).collect())) == expected


def test_most_products_are_traced_without_comparing_chunks(ledger, monkeypatch):
    monkeypatch.setattr(trace, "carry_forward", None)
    assert trace.batch_order_trace(ledger).count() > 0


def test_ages_follow_from_the_deliveries(ledger):
    rows = by_product(ledger)
    expected = Counter()
    for product, own in rows.items():
        for _, _, made, _, _, day, units in serve(own):
            expected[product, (day - made).days] += units
    found = trace.sold_stock_age(trace.units_sold(ledger)).collect()
    assert {r[:2]: r["units_sold"] for r in found} == expected
    for product in {r[0] for r in found}:
        own = [r for r in found if r[0] == product]
        assert sum(r["share_of_units"] for r in own) == pytest.approx(1)
        assert max(own, key=lambda r: r["age_days"])["cumulative_share"] == pytest.approx(1)


@pytest.mark.parametrize("day", [0, 3, 9])
def test_goods_on_hand_are_neither_sold_nor_expired(ledger, day):
    as_of = START + dt.timedelta(days=day)
    expected = Counter()
    for product, own in by_product(ledger).items():
        here = lambda made, last: made <= as_of and (last is None or last > as_of)
        for r in own:
            if r["sort_order"] > 2 and here(r["received_date"], r["transaction_date"]):
                expected[product, (as_of - r["received_date"]).days] += r["potential_waste_qty"]
        for _, _, made, last, _, sold, units in serve(own):
            if here(made, last) and sold <= as_of:
                expected[product, (as_of - made).days] -= units
    found = trace.stock_age_on_hand(ledger, as_of).collect()
    assert found and {r[:2]: r["units_on_hand"] for r in found} == +expected


def test_age_of_the_sample_product(spark):
    # All 15 units left on 8 August are from the run of the day before.
    ledger = fifo_ledger(cupcake_inputs(spark), received_date=True)
    rows = trace.stock_age_on_hand(ledger, dt.date(2024, 8, 8)).collect()
    assert [(r["age_days"], r["units_on_hand"]) for r in rows] == [(1, 15)]


@pytest.mark.parametrize("rows_per_chunk", [7, 1_000_000])
def test_whoever_books_first_is_promised_most(ledger, inputs, rows_per_chunk):
    rows = {p: [r for r in own if r["sort_order"] != 2] for p, own in by_product(ledger).items()}
    expected = Counter()
    for r in sorted(inputs.customer_orders.collect(), key=lambda r: (
            r["recorded_at"], r["customer_order_number"], r["delivery_date"], r["qty"])):
        own = rows[r["product_code"]]

        def promise(qty):
            return {"transaction_date": r["delivery_date"], "sort_order": 2, "reference_number": "new",
                    "produced_qty": 0, "ordered_qty": qty, "potential_waste_qty": 0}

        best = max(q for q in range(r["qty"] + 1) if project([*own, promise(q)]) == 0)
        own.append(promise(best))
        expected[(r["product_code"], r["customer_order_number"], r["delivery_date"], r["recorded_at"], r["qty"], best)] += 1
    found = promises.order_promises(ledger, inputs.customer_orders, rows_per_chunk).collect()
    assert Counter(map(tuple, found)) == expected
    promised = Counter()
    for r in found:
        promised[r["product_code"]] += r["promised_qty"]
    totals = reports.product_totals(fifo.project_steps(ledger)).collect()
    assert promised == Counter({r["product_code"]: r["sold_qty"] for r in totals})


def test_most_promises_need_no_chunks(spark, capsys):
    # Made-up goods and orders: "a" has both, "b" only goods and "c" only orders.
    inputs = make_inputs(
        spark, stock=[(p, "s1", 5, d("2024-01-01"), None) for p in "ab"],
        orders=[("a", "o1", 3, d("2024-01-02")), ("a", "o2", 3, d("2024-01-02")), ("c", "o3", 1, d("2024-01-02"))])
    found = promises.order_promises(fifo_ledger(inputs), inputs.customer_orders)
    capsys.readouterr()
    found.explain()
    # The stored orders are read once and not compared with other chunks.
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Window" not in plan
    assert {(r["product_code"], r["customer_order_number"]): r["promised_qty"] for r in found.collect()} == {
        ("a", "o1"): 3, ("a", "o2"): 2, ("c", "o3"): 0}


def test_runs_are_cut_as_far_as_all_orders_allow(ledger):
    expected = Counter()
    for product, own in by_product(ledger).items():
        base, rows = project(own), own
        receipts = [r for r in own if r["sort_order"] == 1]
        receipts.sort(key=lambda r: (r["reference_number"], r["produced_qty"]))
        for r in sorted(receipts, key=lambda r: r["transaction_date"], reverse=True):
            expiry = next(e for e in rows if e["sort_order"] == 4 and e["received_date"] == r["transaction_date"]
                          and e["reference_number"][6:] == r["reference_number"]
                          and e["potential_waste_qty"] == r["produced_qty"] and not e.get("cut"))

            def without(qty):
                others = [x for x in rows if x is not r and x is not expiry]
                return [*others, {**r, "produced_qty": r["produced_qty"] - qty},
                        {**expiry, "potential_waste_qty": r["produced_qty"] - qty, "cut": True}]

            best = max(q for q in range(r["produced_qty"] + 1) if project(without(q)) == base)
            if best:
                expected[(product, r["reference_number"], r["transaction_date"], r["produced_qty"], best)] += 1
            rows = without(best)
    assert expected and Counter(map(tuple, simulation.production_cut_proposals(ledger).collect())) == expected


def test_laws_hold_on_tables_with_odd_rows(spark, data_dir):
    inputs = usable_inputs(read_inputs(spark, f"{data_dir}/odd"))
    ledger = fifo_ledger(inputs, usable=True, received_date=True)
    totals = {r["product_code"]: r["sold_qty"] for r in reports.product_totals(fifo.project_steps(ledger)).collect()}
    promised = defaultdict(int)
    found = promises.order_promises(ledger, inputs.customer_orders).collect()
    assert len(found) == inputs.customer_orders.count()
    for r in found:
        promised[r["product_code"]] += r["promised_qty"]
    assert dict(promised) == {p: totals[p] for p in promised} and sum(promised.values()) == sum(totals.values())

    traced = trace.batch_order_trace(ledger)
    late = traced.where("delivered_qty <= 0 OR delivery_date < production_date OR delivery_date > expiration_date")
    assert late.isEmpty() and not traced.isEmpty()


def test_ages_add_up_to_the_projection_where_batches_expire_in_order(spark, data_dir):
    ledger = fifo_ledger(read_inputs(spark, f"{data_dir}/odd"), received_date=True).persist()
    ordered, batches = set(), defaultdict(list)
    for r in ledger.where("sort_order > 2").select("product_code", "received_date", "transaction_date").collect():
        batches[r[0]].append((r[1], r[2] or dt.date.max))
    for product, own in batches.items():
        expiries = [last_day for _, last_day in sorted(own)]
        if expiries == sorted(expiries):
            ordered.add(product)
    steps = fifo.project_steps(ledger)
    sold = Counter()
    for r in trace.sold_stock_age(trace.units_sold(ledger)).collect():
        sold[r["product_code"]] += r["units_sold"]
    assert ordered and all(sold[r["product_code"]] == r["sold_qty"] for r in reports.product_totals(steps).collect()
                           if r["product_code"] in ordered)
    for as_of in (dt.date(2024, 6, 30), dt.date(2025, 6, 30)):
        held = Counter()
        for r in trace.stock_age_on_hand(ledger, as_of).collect():
            held[r["product_code"]] += r["units_on_hand"]
        stock = {r["product_code"]: r["stock"] for r in reports.stock_as_of_date(steps, as_of).collect()}
        assert all(held[p] == stock.get(p, 0) for p in ordered)

"""Rows of products that fit into a task are shuffled only once after their timeline is stored."""

from __future__ import annotations

import os

import pytest

from shelfscan.operators import fifo, planning, quality, reports
from shelfscan.operators.ledger import fifo_ledger
from shelfscan.plans import jobs, publishing
from shelfscan.session import shared_dir
from tests.builders import cupcake_inputs, d, make_inputs


def shuffles(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_projection_moves_rows_once(spark, capsys):
    assert shuffles(fifo.fifo_stock_projection(cupcake_inputs(spark)), capsys) == 1


def test_back_orders_move_and_sort_rows_once(spark, capsys):
    lines = planning.backorder_delivery_dates(fifo_ledger(cupcake_inputs(spark)))
    assert shuffles(lines, capsys) == 1
    lines.explain()
    plan = capsys.readouterr().out
    assert plan.count("- Sort ") == 1 and "Window" not in plan and "Join" not in plan


def test_capped_and_exact_projection_share_one_ledger(spark, tmp_path):
    for name, df in {"products": cupcake_inputs(spark).products, **cupcake_inputs(spark).movements()}.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    gap = jobs.capped_vs_exact_gap(spark, str(tmp_path))
    assert not [f for f in gap.inputFiles() if str(tmp_path) in f]
    assert gap.count() == 0


def test_invariants_move_rows_once(spark, capsys):
    projection = fifo.fifo_stock_projection(cupcake_inputs(spark))
    assert shuffles(reports.projection_invariants(projection), capsys) == 1


def test_only_rows_of_unknown_products_are_compared_for_repeats(spark, capsys):
    orders = [("a", "o1", 1, d("2024-01-01")), ("A ", "o2", 2, d("2024-01-01")), ("A ", "o2", 2, d("2024-01-01"))]
    found = quality.unknown_product_movements(make_inputs(spark, products=[("A", None, 1)], orders=orders))
    assert sorted(map(tuple, found.collect())) == [
        ("customer_orders", "A ", 1, 2, "A"), ("customer_orders", "a", 1, 1, "A")]
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("recorded_at") < plan.index("LeftSemi")


def test_projection_run_leaves_only_its_tables(spark, tmp_path):
    for name, df in {"products": cupcake_inputs(spark).products, **cupcake_inputs(spark).movements()}.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    folder = shared_dir(spark).removeprefix("file:")
    before = {f for f in os.listdir(folder) if f.startswith("timeline")}
    publishing.projection_run(spark, str(tmp_path), f"{tmp_path}/out")
    assert {f for f in os.listdir(folder) if f.startswith("timeline")} == before

"""Results and published tables over several runs."""

from __future__ import annotations

import datetime as dt

from builders import cupcake_inputs, make_inputs
from shelfscan.plans import jobs, publishing, storage

TABLES = ("products", "stock_batches", "production_orders", "customer_orders")


def write_inputs(inputs, folder):
    for name in TABLES:
        getattr(inputs, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_second_run_leaves_the_first_result_readable(spark, tmp_path):
    first = jobs.product_totals(spark, write_inputs(cupcake_inputs(spark), tmp_path / "first"))
    other = make_inputs(spark, stock=[("a", "b1", 5, dt.date(2024, 1, 1), None)])
    second = jobs.product_totals(spark, write_inputs(other, tmp_path / "second"))
    assert [r["product_code"] for r in first.collect()] == ["cupc01"]
    assert [r["product_code"] for r in second.collect()] == ["a"]


def test_a_rerun_replaces_the_published_tables(spark, tmp_path):
    folder = write_inputs(cupcake_inputs(spark), tmp_path / "inputs")
    first, again = (sorted(publishing.projection_run(spark, folder).collect()) for _ in range(2))
    assert first == again and len(first) == 3
    root = storage.output_root(spark, "projection_run", folder)
    assert root == storage.output_root(spark, "projection_run", folder + "/")
    assert root != storage.output_root(spark, "projection_run", str(tmp_path))
    for name, count in first:
        assert spark.read.parquet(f"{root}/{name}").count() == count

"""Projections stored in buckets of products."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from builders import d, make_inputs
from shelfscan.operators import fifo
from shelfscan.plans import publishing
from shelfscan.session import new_output_dir

BEFORE, CUTOFF, AFTER = (dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (1, 2, 3))


def files(df) -> int:
    return df.select(F.input_file_name()).distinct().count()


def test_a_merge_gives_the_whole_projection_in_few_files(spark):
    # Made-up orders; every third product gets another one after the cutoff.
    orders = [(f"p{i}", "o1", 2, d("2024-01-05"), BEFORE) for i in range(60)]
    orders += [(f"p{i}", "o2", 1, d("2024-01-04"), AFTER) for i in range(0, 60, 3)]
    stock = [(f"p{i}", "b1", 2, d("2024-01-02"), None, BEFORE) for i in range(60)]
    inputs = make_inputs(spark, stock=stock, orders=orders)
    table = new_output_dir(spark, "stored")
    # Without merging small partitions, tasks are as many as for large tables.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        known = fifo.fifo_stock_projection(publishing.recorded_by(inputs, CUTOFF), buckets=4)
        publishing.write_projection_table(known, table, 4)
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert files(spark.read.parquet(table)) <= tasks + 4
        for _ in range(2):
            publishing.merge_new_rows(spark, inputs, CUTOFF, table, 4)
            stored = spark.read.parquet(table)
            assert Counter(map(tuple, stored.select(*fifo.FIFO_COLUMNS).collect())) == Counter(
                map(tuple, fifo.fifo_stock_projection(inputs).collect()))
            assert files(stored) <= tasks + 2 * 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

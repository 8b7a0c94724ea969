"""Jobs that maintain written tables: the full projection run, incremental merges, CSV export.

Restart safety comes from staging: every output is first written to a fresh staging folder
and only swapped in (or merged into the target's partitions) once complete, so rerunning a
stopped job recomputes the same result and a finished rerun leaves the tables unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.operators import fifo, quality, reports, running
from shelfscan.operators.fifo import FIFO_COLUMNS
from shelfscan.operators.ledger import fifo_ledger, is_usable, union_all, usable_inputs
from shelfscan.operators.steps import bucket_of, gathered, removing_timelines, written
from shelfscan.plans.storage import output_root, publish, stage, write_table
from shelfscan.session import delete_path, new_output_dir
from shelfscan.sources.tables import (BAD_LINE, SCHEMAS, Inputs, read_csv, read_damaged_csv, read_inputs,
                                      write_csv)

PROJECTIONS = ("order_fulfilment_projection", "expiry_projection", "fifo_stock_projection")

# Default knowledge cut-off for the incremental merge job.
DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Number of product buckets a stored projection is partitioned into; a merge rewrites only
# the buckets of products with new rows.
DEFAULT_BUCKETS = 64


def projection_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read, validate, and write the quarantine and the three projections.

    Usable rows are written once and read back, so the three projections share one
    de-duplication and a lost executor never recomputes it. The FIFO projection must pass
    every balance law before anything is published.
    """
    root = root or output_root(spark, "projection_run", folder)
    inputs = read_inputs(spark, folder)
    usable, usable_paths = {}, []
    with removing_timelines(spark):
        staged = {"movement_quarantine": stage(quality.movement_quarantine(inputs), root,
                                               "movement_quarantine")}
        for name, df in usable_inputs(inputs).movements().items():
            path = stage(df, root, f"usable-{name}")
            usable_paths.append(path)
            usable[name] = spark.read.schema(SCHEMAS[name]).parquet(path)
        u = Inputs(products=inputs.products, **usable)
        staged["order_fulfilment_projection"] = stage(
            running.order_fulfilment_projection(u, usable=True), root, "order_fulfilment_projection")
        staged["expiry_projection"] = stage(running.expiry_projection(u, usable=True), root,
                                            "expiry_projection")
        staged["fifo_stock_projection"] = stage(fifo.fifo_stock_projection(u, usable=True), root,
                                                "fifo_stock_projection")
    for path in usable_paths:
        delete_path(spark, path)  # usable rows this run staged for itself
    with removing_timelines(spark):
        reports.assert_invariants(reports.projection_invariants(
            spark.read.parquet(staged["fifo_stock_projection"])))
    for name, path in staged.items():
        publish(spark, path, root, name)
    counts = [(name, spark.read.parquet(f"{root}/{name}").count()) for name in PROJECTIONS]
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


def _bucket(n: int) -> F.Column:
    return bucket_of(n, "product_code").alias("bucket")


def write_projection_table(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store a projection partitioned by product bucket."""
    df.select(*FIFO_COLUMNS, _bucket(buckets)).write.mode("overwrite").partitionBy(
        "bucket").parquet(path)


def recorded_by(inputs: Inputs, cutoff: dt.datetime, after: bool = False) -> Inputs:
    ts = F.lit(cutoff).cast("timestamp")
    cond = (F.col("recorded_at") > ts) if after else (F.col("recorded_at") <= ts)
    return inputs.replace(**{n: df.where(cond) for n, df in inputs.movements().items()})


def merge_new_rows(spark: SparkSession, inputs: Inputs, cutoff: dt.datetime, table: str,
                   buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace, in a stored projection, every product with usable rows recorded after cutoff.

    Their rows are recomputed from all input rows; other products keep their stored rows.
    Only the buckets holding touched products are rewritten. Their new files replace the old ones once all
    are complete (dynamic partition overwrite), so rerunning the merge is idempotent.
    """
    new = recorded_by(inputs, cutoff, after=True)
    touched = None
    for name, df in new.movements().items():
        codes = df.where(is_usable(name)).select("product_code")
        touched = codes if touched is None else touched.unionByName(codes)
    with removing_timelines(spark):
        # Read back from files, their size is known, and a small list is sent to the rows instead of moving them.
        touched = written(touched.distinct().select("product_code", _bucket(buckets)))
        if touched.isEmpty():
            return
        fresh = fifo.project_ledger(fifo_ledger(inputs).join(touched.select("product_code"), "product_code", "left_semi"),
                                    buckets=buckets)
        stored = spark.read.parquet(table)
        kept = (stored.join(touched.select("bucket").distinct(), "bucket", "left_semi")
                .join(touched.select("product_code"), "product_code", "left_anti"))
        merged = gathered(kept.select(*FIFO_COLUMNS, "bucket")).unionByName(
            fresh.select(*FIFO_COLUMNS, _bucket(buckets)))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table))


def incremental_projection_merge(spark: SparkSession, folder: str,
                                 cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the projection as known at `cutoff`, then merge the later rows into it."""
    inputs = read_inputs(spark, folder)
    table = new_output_dir(spark, "incremental_projection")
    with removing_timelines(spark):
        write_projection_table(fifo.fifo_stock_projection(recorded_by(inputs, cutoff), buckets=DEFAULT_BUCKETS), table)
    merge_new_rows(spark, inputs, cutoff, table)
    return spark.read.parquet(table).select(*FIFO_COLUMNS)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four tables as CSV with headers into a fresh folder and read them back.

    rows_changed counts original rows without an identical row among those read back,
    matching copies one to one (EXCEPT ALL).
    """
    inputs = read_inputs(spark, folder)
    out = new_output_dir(spark, "csv_round_trip")
    rows = []
    frames = {"products": inputs.products, **inputs.movements()}
    for name, df in frames.items():
        path = f"{out}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, SCHEMAS[name])
        rows.append((name, df.count(), back.count(), df.exceptAll(back).count()))
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, rows_read bigint, rows_changed bigint")


def load_damaged_csv(spark: SparkSession, files: dict[str, str], schemas: dict[str, T.StructType],
                     root: str) -> DataFrame:
    """Load CSV files into tables under `root` and list the lines that could not be loaded.

    `files` gives the path of each table's files. Good lines replace the table `<root>/<name>`; a damaged
    line does not stop the run but comes back as a row with `source_table` and `line_text`.
    """
    bad = []
    for name, path in files.items():
        read = spark.read.parquet(stage(read_damaged_csv(spark, path, schemas[name]), root, f"{name}-lines"))
        write_table(spark, read.where(F.col(BAD_LINE).isNull()).drop(BAD_LINE), root, name)
        bad.append(read.where(F.col(BAD_LINE).isNotNull()).select(
            F.lit(name).alias("source_table"), F.col(BAD_LINE).alias("line_text")))
    return union_all(*bad)

"""Writing results as tables in the shared folder, replaced atomically per run.

A table is a folder of Parquet files. `publish` writes to a staging folder first and swaps it
in only when the write has finished, so a rerun replaces earlier output instead of appending,
and a run stopped midway leaves the previous output in place until a restart completes.
Earlier versions are kept under `_staging/retired-*` rather than deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfscan.session import new_output_dir, path_exists, rename_path, shared_dir


def output_root(spark: SparkSession, name: str, folder: str) -> str:
    """Where a job keeps its tables on the input `folder`: the same place in every session.

    A session's own checkpoint folder is new each time, so the folder named in the settings comes first.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    inputs = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared.rstrip('/')}/{name}-{inputs}"


def write_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write one run's result to a folder of its own, so that later runs leave it readable."""
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def stage(df: DataFrame, root: str, name: str) -> str:
    """Write `df` into a fresh staging folder under `root`; returns its path."""
    path = f"{root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    write_parquet(df, path)
    return path


def publish(spark: SparkSession, staged: str, root: str, name: str) -> str:
    """Swap a fully written staging folder in as `<root>/<name>`, replacing the old one.

    The previous version is moved aside under `<root>/_staging/retired-*`, not deleted: it was
    written by an earlier run, so its removal is left to the owner's retention policy.
    """
    target = f"{root}/{name}"
    if path_exists(spark, target):
        retired = f"{root}/_staging/retired-{name}-{uuid.uuid4().hex[:12]}"
        if not rename_path(spark, target, retired):
            raise RuntimeError(f"could not move {target} aside")
    if not rename_path(spark, staged, target):
        raise RuntimeError(f"could not publish {staged} as {target}")
    return target


def write_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write and publish one table, and return it read back from storage."""
    target = publish(spark, stage(df, root, name), root, name)
    return spark.read.parquet(target)

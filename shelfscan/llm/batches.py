"""Append columns that Python computes from Arrow batches, leaving the other columns untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shelfscan.session import ship_package


# About as many bytes of a batch are turned into Python objects at a time.
PART_BYTES = 8_000_000


def quoted(name: str) -> str:
    """A column name as it must be written where dots and backticks have a meaning."""
    return "`" + name.replace("`", "``") + "`"


def free_name(wanted: str, taken: list[str]) -> str:
    """`wanted`, with underscores added until no name in `taken` equals it, whatever its case."""
    lower = {name.lower() for name in taken}
    while wanted.lower() in lower:
        wanted += "_"
    return wanted


def bounded_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PART_BYTES."""
    for batch in batches:
        rows = max(1, PART_BYTES * batch.num_rows // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def append_columns(df: DataFrame, inputs: list[str], outputs: str,
                   make: Callable[[], Callable[..., tuple]],
                   keep: list[str] | None = None) -> DataFrame:
    """`df` with the columns of the DDL string `outputs` added.

    A column of `df` with the same name, whatever its case, is replaced.

    `make` runs once per task, where it can load models; what it returns is called with one
    Python list per input column and returns one sequence per output column. `keep` names the
    columns of `df` to carry along, all by default.
    """
    ship_package(df.sparkSession)
    added = StructType.fromDDL(outputs)
    replaced = {name.lower() for name in added.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in replaced]
    # Columns travel under plain names: a replaced one can still be read, and no name needs quotes.
    width = len(kept)
    staged = df.select(*[df[quoted(c)].alias(f"c{i}") for i, c in enumerate([*kept, *inputs])])
    fields = [StructField(f"out{i}", f.dataType) for i, f in enumerate(added.fields)]
    schema = StructType(staged.schema.fields[:width] + fields)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added).types
        row_function = make()
        for batch in bounded_parts(batches):
            columns = row_function(*[c.to_pylist() for c in batch.columns[width:]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width],
                 *[pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]],
                names=schema.names)

    return staged.mapInArrow(compute, schema).toDF(*kept, *added.names)

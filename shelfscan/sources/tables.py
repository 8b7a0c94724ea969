"""Declared schemas and readers for the planning tables.

Types are always declared, never inferred: inference can misread codes such as `31E02` as
numbers and dates as strings. Parquet and CSV inputs share the same schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("shelf_life_days", T.IntegerType()),
])

STOCK_BATCHES_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("batch_number", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("production_date", T.DateType()),
    T.StructField("expiration_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

PRODUCTION_ORDERS_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("production_order_number", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("production_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

CUSTOMER_ORDERS_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("customer_order_number", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "stock_batches": STOCK_BATCHES_SCHEMA,
    "production_orders": PRODUCTION_ORDERS_SCHEMA,
    "customer_orders": CUSTOMER_ORDERS_SCHEMA,
}

MOVEMENT_TABLES = ("stock_batches", "production_orders", "customer_orders")


@dataclass(frozen=True)
class Inputs:
    """The four planning tables as DataFrames."""

    products: DataFrame
    stock_batches: DataFrame
    production_orders: DataFrame
    customer_orders: DataFrame

    def movements(self) -> dict[str, DataFrame]:
        return {"stock_batches": self.stock_batches,
                "production_orders": self.production_orders,
                "customer_orders": self.customer_orders}

    def replace(self, **tables: DataFrame) -> "Inputs":
        current = {"products": self.products, **self.movements()}
        current.update(tables)
        return Inputs(**current)

    def for_product(self, product_code: str) -> "Inputs":
        """The rows of one product in every table; the filter reaches each Parquet scan."""
        keep = F.col("product_code") == F.lit(product_code)
        return Inputs(products=self.products.where(keep),
                      **{name: df.where(keep) for name, df in self.movements().items()})


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one planning table `<folder>/<name>.<fmt>` with its declared schema."""
    schema = SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported format: {fmt}")


def read_inputs(spark: SparkSession, folder: str, fmt: str = "parquet") -> Inputs:
    """Read the four planning tables from one folder."""
    return Inputs(**{name: read_table(spark, folder, name, fmt) for name in SCHEMAS})


def inputs_from_frames(products: DataFrame, stock_batches: DataFrame,
                       production_orders: DataFrame, customer_orders: DataFrame) -> Inputs:
    """Wrap DataFrames as Inputs, casting each to its declared schema (extra columns dropped)."""
    frames = {"products": products, "stock_batches": stock_batches,
              "production_orders": production_orders, "customer_orders": customer_orders}
    cast = {}
    for name, df in frames.items():
        cols = []
        for field in SCHEMAS[name].fields:
            if field.name in df.columns:
                cols.append(df[field.name].cast(field.dataType).alias(field.name))
            else:
                from pyspark.sql import functions as F
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        cast[name] = df.select(*cols)
    return Inputs(**cast)


# CSV options that keep every value intact: an empty quoted string stays empty text while an
# unquoted empty field is null; quotes, commas and line breaks inside values are escaped;
# leading and trailing spaces are kept; timestamps carry microseconds and an offset.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


# Stands for quoted empty text while a file is read. Spark replaces the field after parsing, so the
# value must be one that no text holds: a noncharacter of Unicode, reserved for internal use.
_EMPTY_TEXT = "\uffff"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header and a declared schema."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=_EMPTY_TEXT).csv(path)
    return df.select(*_with_empty_text(schema))


def _with_empty_text(schema: T.StructType) -> list[Column]:
    return [F.when(F.col(f.name) == _EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]


# Holds a line's text if it is damaged. No table has a column of that name.
BAD_LINE = "_bad_line"


def read_damaged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header, some of whose lines may be damaged.

    A line is damaged if its number of fields is wrong or a value does not fit its column's type. Its text
    stands in the column BAD_LINE, which is NULL for all other lines. Line breaks end a line here even
    within quotes, so that a missing quote can't swallow the lines that follow. Write the result before
    reading single columns of it: Spark only checks the columns that a query asks for.
    """
    options = {**CSV_OPTIONS, "multiLine": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_LINE}
    found = spark.read.schema(T.StructType([*schema.fields, T.StructField(BAD_LINE, T.StringType())])).options(
        **options, emptyValue=_EMPTY_TEXT).csv(path)
    return found.select(*_with_empty_text(schema), BAD_LINE)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header so that read_csv gives back the same values."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")}
    df.write.mode("errorifexists").options(**options, emptyValue='""', quoteAll="false").csv(path)

"""Data quality of the movement tables: quarantine, repeats, unknown codes, late rows.

All checks are grouped aggregates or joins on the normalised movement rows of
`ledger.movement_rows`; repeated rows are collapsed with a hash aggregate on every column,
which spreads evenly however skewed the product codes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.expressions import utc_date
from shelfscan.operators.ledger import movement_rows
from shelfscan.sources.tables import MOVEMENT_TABLES, Inputs

ROW_COLUMNS = ["source_table", "product_code", "reference_number", "qty", "transaction_date",
               "expiration_date", "recorded_at"]


def distinct_movements(inputs: Inputs) -> DataFrame:
    """Distinct rows of the three movement tables (identical repeats once), with reason."""
    return movement_rows(inputs).dropDuplicates(ROW_COLUMNS)


def movement_quarantine(inputs: Inputs) -> DataFrame:
    """Every distinct unusable movement row with the first check it fails."""
    return (movement_rows(inputs).where(F.col("reason").isNotNull()).dropDuplicates(ROW_COLUMNS)
            .select(*ROW_COLUMNS, "reason"))


def usable_movements(inputs: Inputs) -> DataFrame:
    """Every distinct usable movement row in the normalised shape."""
    return distinct_movements(inputs).where(F.col("reason").isNull()).select(*ROW_COLUMNS)


def is_late() -> F.Column:
    """Recorded on a later UTC calendar day than the row's transaction day."""
    return utc_date(F.col("recorded_at")) > F.col("transaction_date")


def _known(inputs: Inputs) -> DataFrame:
    return inputs.products.select(F.col("product_code").alias("known_code")).distinct()


def movement_quality_summary(inputs: Inputs) -> DataFrame:
    """Per movement table: raw, distinct, unusable, usable, unknown-product and late rows."""
    raw = movement_rows(inputs).groupBy("source_table").agg(F.count("*").alias("raw_rows"))
    known = _known(inputs)
    dist = distinct_movements(inputs)
    dist = dist.join(known, dist["product_code"] == known["known_code"], "left")
    usable = F.col("reason").isNull()
    per = dist.groupBy("source_table").agg(
        F.count("*").alias("distinct_rows"),
        F.count(F.when(~usable, 1)).alias("unusable_rows"),
        F.count(F.when(usable & F.col("known_code").isNull(), 1)).alias("unknown_product_rows"),
        F.count(F.when(usable & is_late(), 1)).alias("late_rows"))
    tables = dist.sparkSession.createDataFrame([(t,) for t in MOVEMENT_TABLES], "source_table string")
    out = tables.join(raw, "source_table", "left").join(per, "source_table", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "source_table", F.coalesce("raw_rows", z).alias("raw_rows"),
        F.coalesce("distinct_rows", z).alias("distinct_rows"),
        F.coalesce("unusable_rows", z).alias("unusable_rows"),
        (F.coalesce("distinct_rows", z) - F.coalesce("unusable_rows", z)).alias("usable_rows"),
        F.coalesce("unknown_product_rows", z).alias("unknown_product_rows"),
        F.coalesce("late_rows", z).alias("late_rows"))


def unknown_product_movements(inputs: Inputs) -> DataFrame:
    """Usable movement codes matching no product, their volume and the likely product."""
    # The few unknown codes are found first, so only their rows are compared for repeats.
    rows = movement_rows(inputs).where(F.col("reason").isNull())
    codes = rows.select("product_code").distinct()
    codes = codes.join(_known(inputs), codes["product_code"] == F.col("known_code"), "left_anti")
    unknown = rows.join(codes, "product_code", "left_semi").dropDuplicates(ROW_COLUMNS)
    per = unknown.groupBy("source_table", "product_code").agg(
        F.count("*").alias("rows"), F.sum("qty").alias("total_qty"))
    cleaned = F.upper(F.regexp_replace("product_code", r"^\s+|\s+$", ""))
    per = per.select("*", cleaned.alias("cleaned"))
    cand = inputs.products.select(F.col("product_code").alias("candidate_code"))
    return per.join(cand, per["cleaned"] == cand["candidate_code"], "left").select(
        "source_table", "product_code", "rows", "total_qty", "candidate_code")


def duplicate_movement_rows(inputs: Inputs) -> DataFrame:
    """Movement rows delivered more than once, identical in every column, with copy count."""
    return (movement_rows(inputs).groupBy(*ROW_COLUMNS).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def reference_conflicts(inputs: Inputs) -> DataFrame:
    """References used by two or more distinct usable rows of one product and table."""
    return (usable_movements(inputs)
            .groupBy("source_table", "product_code", "reference_number")
            .agg(F.count("*").alias("distinct_rows"), F.sum("qty").alias("total_qty"))
            .where(F.col("distinct_rows") >= 2))


def late_arrivals(inputs: Inputs) -> DataFrame:
    """Distinct usable rows recorded after their transaction day, with days late."""
    late = movement_rows(inputs).where(F.col("reason").isNull() & is_late())
    return late.dropDuplicates(ROW_COLUMNS).select(
        "source_table", "product_code", "reference_number", "qty", "transaction_date",
        "recorded_at",
        F.datediff(utc_date(F.col("recorded_at")), F.col("transaction_date")).alias("days_late"))


def products_without_movements(inputs: Inputs) -> DataFrame:
    """Products no usable stock, production or order row refers to (exact code match)."""
    used = usable_movements(inputs).select("product_code").distinct()
    return inputs.products.join(used, "product_code", "left_anti").select(
        "product_code", "description", "shelf_life_days")

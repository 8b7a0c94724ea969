"""Scalar column expressions.

All are built from `pyspark.sql.functions`, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that marks the expiry row of a batch in the three-measure ledger.
WASTE_PREFIX = "WASTE "

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def waste_label(ref: Column) -> Column:
    """`WASTE <ref>`; concat_ws keeps a NULL reference from nulling the label's prefix."""
    return F.concat_ws("", F.lit(WASTE_PREFIX), ref)


def add_days(day: Column, days: Column) -> Column:
    """`day + days`, NULL when `days` is NULL or negative (an unusable shelf life)."""
    return F.when(days >= 0, F.date_add(day, days.cast("int")))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of a timestamp, truncated, as a timestamp."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))

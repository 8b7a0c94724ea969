"""Column expressions shared by the operators (all built-in Spark functions)."""

from shelfscan.functions.expressions import WASTE_PREFIX, add_days, utc_date, utc_hour, waste_label

__all__ = ["WASTE_PREFIX", "add_days", "utc_date", "utc_hour", "waste_label"]

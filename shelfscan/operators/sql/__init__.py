"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each `<query>.sql` is one SELECT over the four tables (as views named after them) and the
shared CTEs of `common_ctes.sql`; `statement(name)` joins the two into one statement.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of `<name>.sql` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """One executable DuckDB statement for a query: shared CTEs, then the query's SELECT."""
    return ("WITH RECURSIVE\n" + load("common_ctes") + ",\nq AS (\n" + load(name)
            + "\n)\nSELECT * FROM q")

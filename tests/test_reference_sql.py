"""Each query that has reference SQL gives the same rows as DuckDB on the smallest tables."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck_connection, run_sql
from shelfscan.operators import sql as reference_sql
from shelfscan.operators.ledger import (availability_ledger, expiry_ledger, fifo_ledger,
                                        production_expiry)
from shelfscan.sources.tables import read_inputs

QUERIES = {
    "production_expiry": lambda i: production_expiry(i.production_orders, i.products),
    "availability_ledger": availability_ledger,
    "expiry_ledger": expiry_ledger,
    "fifo_ledger": fifo_ledger,
}


@pytest.fixture(scope="module")
def small(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return read_inputs(spark, folder), duck_connection(folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(small, name):
    inputs, con = small
    expected = run_sql(con, reference_sql.statement(name))
    assert_same_rows(QUERIES[name](inputs), expected)

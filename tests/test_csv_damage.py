"""Damaged lines of a CSV file are set apart, whatever is wrong with them."""

from __future__ import annotations

from shelfscan.plans.publishing import load_damaged_csv
from shelfscan.sources.tables import PRODUCTS_SCHEMA

# Made up: each bad line has one kind of damage.
GOOD = ['"A","x, ""y""",5', '" B ","",0', ',,', '"D",,7']
BAD = ['"E","z",n/a', '"F",7', '"G","z",5,6', '"H","z",5.0', '"I","z",99999999999', '"J","open,5']


def test_each_kind_of_damage(spark, tmp_path):
    (tmp_path / "in.csv").write_text("\n".join(["product_code,description,shelf_life_days", *GOOD[:2], *BAD, *GOOD[2:]]))
    bad = load_damaged_csv(spark, {"products": str(tmp_path / "in.csv")}, {"products": PRODUCTS_SCHEMA}, str(tmp_path))
    assert sorted(map(tuple, bad.collect())) == [("products", line) for line in BAD]
    loaded = spark.read.parquet(str(tmp_path / "products")).collect()
    assert sorted(map(tuple, loaded), key=str) == sorted(
        [("A", 'x, "y"', 5), (" B ", "", 0), (None, None, None), ("D", None, 7)], key=str)

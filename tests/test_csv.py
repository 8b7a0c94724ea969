"""CSV files keep every text value."""

from __future__ import annotations

from shelfscan.session import new_output_dir
from shelfscan.sources.tables import SCHEMAS, read_csv, write_csv


def test_texts_survive(spark):
    texts = [None, "", '""', '"', " padded ", "a,b", "line\nbreak", "back\\slash", "crème", "null"]
    rows = [(f"p{i}", text, None if i % 2 else i) for i, text in enumerate(texts)]
    path = new_output_dir(spark, "csv")
    write_csv(spark.createDataFrame(rows, SCHEMAS["products"]), path)
    back = read_csv(spark, path, SCHEMAS["products"]).collect()
    assert sorted((tuple(r) for r in back), key=lambda r: int(r[0][1:])) == rows

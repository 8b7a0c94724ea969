"""The whole pipeline on made-up documents: each stage's decision shows in what is left."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfscan.llm import queries
from shelfscan.llm.training import held_out

WORDS = "bread oven flour crumb crust loaf yeast rises warms waits turns cools keeps sells".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(900):
        text = " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ly"]) for _ in range(60))
        # Made up for the test: shouted junk, and a harmless stand-in for insults.
        junk, toxic = i % 5 == 1, i % 5 == 2
        text = text.upper().replace(" ", "!! ") if junk else text + " grumblefrotz" * toxic
        docs.append((i, text, "en", "a", len(text), *["extra"] * 4))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(1000 + i, docs[5 * i][1], "en", "b", None, *[None] * 4) for i in range(40)]
    docs += [(2000, *[None] * 8)] * 2
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, "
                          "_SCORE string, _kept string, `_in_0` string, `a.b` string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_drop_what_they_should(spark, tables):
    docs = queries.table(spark, tables, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns, name
    left = {r["doc_id"] for r in docs.collect()}
    clean = {i for i in range(900) if i % 5 not in (1, 2)}
    assert len(left & clean) > 0.98 * len(clean)
    assert len(left - clean - {2000}) < 0.02 * 360 and not any(1000 <= i < 2000 for i in left)


def test_toxic_texts_are_known_from_documents_dropped_before(spark, tables):
    # Of the toxic texts, only those are left that no model may learn from.
    docs = queries.table(spark, tables, "documents").where(
        F.col("doc_id").between(0, 899) & ((F.col("doc_id") % 5 != 2) | held_out("doc_id")))
    left = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, tables).collect()}
    assert docs.where("doc_id % 5 = 2").count() > 10
    assert not any(i % 5 == 2 for i in left) and len(left) > 700


def test_run_packs_every_document_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= queries.SEQUENCE_TOKENS
    assert not pieces.duplicated(["sequence_id", "offset"]).any()


def test_stages_take_an_empty_table(spark, tables):
    empty = queries.table(spark, tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0

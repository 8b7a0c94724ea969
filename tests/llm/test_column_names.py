"""Columns that documents bring along stay as they are, whatever they are called."""

from __future__ import annotations

import os

import pytest

from shelfscan.llm import bpe, fingerprint, packing, pii, simhash

NAMES = ["_group", "_size", "_count", "_kept", "_in_0", "a.b", "back`tick", "_SCORE", "c0", "Other"]


def test_each_operator_keeps_other_columns(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    kept = [f"value {i}" for i in range(len(NAMES))]
    docs = spark.createDataFrame([(1, "one loaf of rye bread", *kept)], ["doc_id", "text", *NAMES])
    cut = packing.cut(packing.tokenise(docs, ranks, 2), 4)
    for result in (bpe.encode_texts(docs, ranks), fingerprint.add_fingerprints(docs, ["text"]), simhash.keep_first(docs),
                   pii.pseudonymise(docs, "key"), cut, packing.pack(cut, 4)):
        for row in result.collect():
            assert [row[name] for name in NAMES] == kept

"""Packed sequences hold every token once, without gaps, and few of them stay part empty."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfscan.llm import packing


def test_sequences_are_gapless_and_nearly_full():
    lengths = np.random.default_rng(1).integers(0, 1025, 3000)
    sequence, offset = packing.sum_of_squares(lengths, 1024)
    for s in range(sequence.max() + 1):
        own = np.flatnonzero((sequence == s) & (lengths > 0))
        own = own[np.argsort(offset[own])]
        ends = np.cumsum(lengths[own])
        assert ends[-1] <= 1024 and offset[own].tolist() == [0, *ends[:-1]]
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 1024


def test_each_piece_goes_where_the_squares_become_smallest():
    # After 6, 6 and 5 of 10 the gaps are 4, 4 and 5. A piece of 4 fills a gap of 4.
    sequence, offset = packing.sum_of_squares(np.array([6, 6, 5, 4]), 10)
    assert sequence.tolist() == [0, 1, 2, 1] and offset.tolist() == [0, 0, 0, 6]


def test_many_pieces_need_hardly_more_sequences_than_their_tokens_fill(spark):
    lengths = np.random.default_rng(2).integers(1, 601, 20_000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    needed = -(-int(lengths.sum()) // 1024)
    assert packing.pack(pieces, 1024).select("sequence_id").distinct().count() <= needed + 3


def test_documents_read_back_from_their_sequences(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = {1: None, 2: "", 3: "One loaf.", 4: "so many  loaves \n" * 40, 5: "x " * 15, 6: "<|endoftext|>", 7: "One loaf."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = packing.tokenise(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 2, keep=["doc_id"])
    rows = packing.pack(packing.cut(ids, 16), 16).toPandas()
    for doc_id, text in texts.items():
        own = rows[rows["doc_id"] == doc_id].sort_values("piece")
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == expected
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert (own["length"].iloc[1:] == 16).all() and own["piece"].tolist() == list(range(len(own)))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum().tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 16


def test_empty_table(spark):
    pieces = spark.createDataFrame([], "doc_id long, piece int, length long, offset string")
    assert packing.pack(pieces, 16).count() == 0

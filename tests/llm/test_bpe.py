"""Token ids equal those of the installed tokeniser library, and decoding is an exact round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from shelfscan.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALPHABET = ["a", "b", "th", "ing", " ", "  ", "\n", " \n", "\t", "'s", "'", "é", "1", "23", "²", "Ⅷ",
            "\x1c", "\x85", "\xa0", "中", "😀", "!", "don't", "AA", "é", "\r\n", "　", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks_path):
    return bpe.Vocabulary(bpe.load_ranks(ranks_path))


@pytest.fixture(scope="module")
def encoding(ranks_path):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.load_ranks(ranks_path),
                             special_tokens={})


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_texts_of_all_kinds_encode_like_the_library(vocabulary, encoding):
    rng = random.Random(4)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 14))) for _ in range(4000)]
    # A small cache has to start anew several times.
    found = bpe.ChunkCache(bpe.table_encoder(vocabulary), size=100).encode([*texts, None])
    assert found == [packed(encoding.encode_ordinary(t)) for t in texts] + [b""]
    assert [bpe.decode(f, vocabulary).decode() for f in found[:-1]] == texts


def test_table_grows_and_is_edited_without_a_new_start(vocabulary):
    rng = random.Random(8)
    letters = "abcdeghinorst"
    for _ in range(200):
        data = "".join(rng.choices(letters, k=300)).encode()
        grown = bpe.PrefixTable(vocabulary, data[:140])
        grown.append(data[140:])
        assert grown.last == bpe.PrefixTable(vocabulary, data).last
        start, stop = sorted(rng.sample(range(300), 2))
        new = "".join(rng.choices(letters, k=rng.randint(0, 9))).encode()
        grown.replace(start, min(stop, start + 9), new)
        assert grown.last == bpe.PrefixTable(vocabulary, grown.data).last


def test_an_edit_far_from_the_end_redoes_few_entries(vocabulary):
    data = b"thisisonelongwordwithoutspaces" * 200
    assert bpe.PrefixTable(vocabulary, data).replace(50, 51, b"x") < 1000


def test_odd_rows(spark, ranks_path, encoding):
    long = "loaf, " * 100_000
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, long)], "doc_id long, ids string")
    rows = bpe.decode_ids(bpe.encode_texts(docs.withColumnRenamed("ids", "text"), ranks_path),
                          ranks_path).collect()
    assert [(r["doc_id"], bytes(r["ids"]), bytes(r["decoded"]).decode()) for r in rows] == [
        (1, b"", ""), (2, b"", ""), (2, b"", ""), (None, packed(encoding.encode_ordinary(long)), long)]
    once = bpe.encode_texts(docs.withColumnRenamed("ids", "text"), ranks_path, decoded="decoded")
    assert [(r["ids"], r["decoded"]) for r in once.collect()] == [(r["ids"], r["decoded"]) for r in rows]
    assert bpe.encode_texts(docs.limit(0), ranks_path, text="ids").count() == 0

"""Formatted conversations read back as they were said, whatever their texts hold."""

from __future__ import annotations

import random

from shelfscan.llm.chat import format_conversations, masked_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def read(spark, rows):
    df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    return {r["conv_id"]: r for r in df.select(
        "*", read_turns("formatted").alias("turns"),
        masked_text("formatted", "loss_spans").alias("loss")).collect()}


def test_turns_of_one_role_share_a_block(spark):
    # Made-up turns.
    found = read(spark, [(1, 3, "assistant", "c"), (1, 1, "user", "a"), (1, 2, "assistant", "b")])[1]
    assert found["formatted"] == "### user: a</turn>\n### assistant: b</turn>c</turn>\n"
    assert [found["formatted"][s["start"]:s["start"] + s["length"]] for s in found["loss_spans"]] == ["b", "c"]


def test_control_strings_in_texts_are_read_back(spark):
    rng = random.Random(3)
    # Made-up turns of pieces that look like the template.
    pieces = ["###", "#", "\\", "</turn>", "<\\/turn>", "\n", "### user: ", ": ", "é", "😀", " ", "$1", "a"]
    rows = [(c, t, rng.choice(["user", "assistant", "a: b#\\", ""]), "".join(rng.choices(pieces, k=rng.randint(0, 7))))
            for c in range(150) for t in range(rng.randint(1, 6))]
    found = read(spark, rows)
    for conv in range(150):
        said = [(r, x) for c, _, r, x in rows if c == conv]
        assert [tuple(t) for t in found[conv]["turns"]] == said
        assert found[conv]["loss"] == "".join(x for r, x in said if r == "assistant")


def test_odd_rows(spark):
    found = read(spark, [(1, None, None, None), (1, 1, "user", "x"), (1, 1, "user", "x"), (None, 1, "user", "y")])
    assert [tuple(t) for t in found[1]["turns"]] == [("", ""), ("user", "x"), ("user", "x")]
    assert [tuple(t) for t in found[None]["turns"]] == [("user", "y")]
    assert read(spark, []) == {}

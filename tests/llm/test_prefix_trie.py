"""The trie equals one built by walking every conversation."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shelfscan.llm import prefix_trie as trie

SCHEMA = "conv_id long, position int, role string, text string, node string"


def walk(conversations):
    """The definition, node by node."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in own if len(conversations[c]) == len(node)))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(1 for n in members if n and n[:-1] == node), sum(1 for n in below if n not in inner),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, size):
    """Invented conversations that share beginnings, one of them much longer than the others."""
    draw = random.Random(seed)
    turns = [("user", "one loaf"), ("assistant", "two  loaves\n please"), ("user", ""), ("", "rye")]
    conversations = {i: [turns[min(draw.randrange(6), 3)] for _ in range(draw.randrange(7))] for i in range(size)}
    conversations[size + 7] = [turns[0]] * 40
    conversations[size + 3] = [turns[0]] * 25 + [turns[1]] * 5
    return conversations


def as_rows(conversations):
    for conv_id, turns in conversations.items():
        yield conv_id, None, None, None, "x"
        for position, (role, text) in enumerate(turns, 1):
            yield conv_id, position, role or None, text or None, "x"


@pytest.mark.parametrize("part_turns", [12, trie.PART_TURNS])
def test_equals_a_trie_built_by_walking(spark, part_turns):
    conversations = made_up(3, 60)
    turns = spark.createDataFrame([*as_rows(conversations), (None, 1, "user", "lost", "x")], SCHEMA)
    result = trie.prefix_trie(turns, part_turns)
    assert result.columns == trie.COLUMNS
    assert sorted(map(tuple, result.collect()), key=str) == walk(conversations)


def test_totals_of_random_forests():
    draw = random.Random(1)
    for size in (1, 2, 3, 10, 200):
        for reach in (1, 3, size):
            parents = [-1 if i == 0 or draw.random() < 0.05 else draw.randrange(max(0, i - reach), i) for i in range(size)]
            values = [(draw.randrange(9), 1) for _ in parents]
            totals = [list(v) for v in values]
            for i in reversed(range(size)):
                if parents[i] >= 0:
                    totals[parents[i]] = [a + b for a, b in zip(totals[parents[i]], totals[i])]
            assert trie.split_within_task(parents, values) == totals


def test_turns_are_numbered_in_order(spark, monkeypatch):
    monkeypatch.setattr(trie, "CHUNK_TURNS", 3)
    turns = [(1, t, "user", f"{t}") for t in (9, 2, 5, -4, 0)] + [(1, None, None, None), (1, 5, "a", "first"), (2, 7, "", ""), (None, 1, "", "")]
    numbered = trie.number_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, numbered.collect())) == [
        (1, 1, "", ""), (1, 2, "user", "-4"), (1, 3, "user", "0"), (1, 4, "user", "2"), (1, 5, "a", "first"),
        (1, 6, "user", "5"), (1, 7, "user", "9"), (2, 1, "", "")]


def test_empty_and_turnless(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = trie.prefix_trie(spark.createDataFrame([(4, None, None, None, None)], SCHEMA)).collect()
    assert list(map(tuple, only)) == walk({4: []})

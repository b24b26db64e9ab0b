"""The trie of conversations against one built in plain Python. All chats are made up by the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from brewlens.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth long, a string"


def trie_of(turns, ids):
    """Rows of the trie, as sets of members for each beginning."""
    told = {i: [] for i in ids}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "")):
        told[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(told):
        for depth in range(len(told[conv]) + 1):
            members[tuple(told[conv][:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) if below else 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(told[c]) == len(node))
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def frame(spark, turns):
    return spark.createDataFrame([(*t, 1, "x") for t in turns], TURNS)


def rows_of(result):
    return sorted(map(tuple, result.collect()), key=str)


def chats(rng, n):
    turns = []
    for conv in range(n):
        for turn in range(rng.randint(1, 7)):
            # Few different texts, so that many beginnings are shared.
            text = rng.choice(["hi", "hello 🍺", "", None, "tell me more " * 3][:5 if turn else 2])
            turns.append((conv, turn, ("user", "assistant")[turn % 2], text))
    return turns


@pytest.mark.parametrize("members", [3, 1000])
def test_trie_matches_plain_python(spark, monkeypatch, members):
    monkeypatch.setattr(prefix_trie, "CROWN_MEMBERS", members)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", 100)
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 4)
    turns = chats(random.Random(1), 200)
    ids = {t[0] for t in turns} | {1000, 1001}
    named = spark.createDataFrame([(i,) for i in [*ids, 1000]], "conv_id long")
    assert rows_of(prefix_trie.conversation_trie(frame(spark, turns), named)) == trie_of(turns, ids)


def test_odd_turns(spark):
    turns = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "zuser", "a"), (2, 5, "", ""), (2, 9, "user", "a"),
             (3, 1, "user", "x" * 100_000), (4, 1, "user", "x" * 100_000), (-5, 1, "us", "er")]
    lost = [(None, 1, "user", "nobody's")]
    found = rows_of(prefix_trie.conversation_trie(frame(spark, turns + lost)))
    assert found == trie_of(turns, {t[0] for t in turns})
    repeated = [(1, 0, "user", "a")] * 3
    assert len(rows_of(prefix_trie.conversation_trie(frame(spark, repeated)))) == 4


def test_no_conversations_no_root(spark):
    assert rows_of(prefix_trie.conversation_trie(frame(spark, []))) == []


def test_slots_are_minimal_and_know_their_digests():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-2**62, 2**62, (2, 5000))
    a[:100] = a[0]
    table = prefix_trie.SlotTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(5000))
    assert (table.slots(a, b + 1) == -1).all()

"""The conversation tree compared with one built from whole prefixes in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerloom.llm.conversation_trie import PackedTrie, conversation_trie, gathered_turns

SCHEMA = "conv_id long, turn int, role string, text string, turns string"


def rows_made_up(seed: int = 2):
    """Conversations made up for the test: many share openings, some rows are odd."""
    pick = random.Random(seed)
    rows = []
    for conv_id in range(300):
        for turn in range(pick.randrange(1, 7)):
            text = pick.choice(["hi", "hi", "hi", "héllo", f"only {conv_id}"]) if turn < 4 else f"{turn}{pick.randrange(3)}"
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else "assistant", text, "x"))
    rows += [(300 + i, t, "user", f"copy {t}", None) for i in range(40) for t in range(30)]
    rows += [(500, None, None, None, None), (500, 1, "user", "b", None), (500, 1, "user", "a", None), (500, 1, "user", "a", None), (None, 1, "user", "a", None)]
    pick.shuffle(rows)
    return rows


def in_order(rows):
    turns = {}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}


def expected(conversations):
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        own = (len(nodes[path]) - 1) * len(path[-1][1]) if path else 0
        below = children.get(path, [])
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = own + sum(saved[c] for c in below)
    want = set()
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(c for c in members if len(conversations[c]) == len(path)))
        want.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children.get(path, [])),
                  leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return want


@pytest.mark.parametrize("crowded,shard_turns", [(10_000, 1 << 17), (10, 1 << 17), (3, 20), (0, 1)])
def test_equals_a_tree_of_whole_prefixes(spark, crowded, shard_turns):
    rows = rows_made_up()
    got = conversation_trie(gathered_turns(spark.createDataFrame(rows, SCHEMA)), crowded, shard_turns).collect()
    want = expected(in_order(rows))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_conversations_without_turns_and_empty_table(spark):
    kind = "conv_id long, turns array<struct<a: bigint, b: bigint, letters: int>>"
    got = conversation_trie(spark.createDataFrame([(7, []), (3, []), (11, [(1, 1, 5)])], kind)).collect()
    ends = hashlib.sha256(b"3,7").hexdigest()
    assert {tuple(r)[:7] for r in got} == {(3, 0, None, 3, 1, 1, 0), (11, 1, 3, 1, 0, 1, 0)}
    assert {r.ends_sha256 for r in got} == {ends, hashlib.sha256(b"11").hexdigest()}
    assert conversation_trie(spark.createDataFrame([], kind)).count() == 0


def test_packed_arrays_stay_small():
    pick = np.random.default_rng(1)
    sizes = pick.integers(1, 8, 4000)
    turns = np.where(pick.random(sizes.sum()) < 0.5, pick.integers(0, 20, sizes.sum()), np.arange(20, 20 + sizes.sum()))
    trie = PackedTrie(sizes, turns)
    nodes = sum(len(np.unique(at)) for _, at in trie.walk())
    assert (trie.check >= 0).sum() + 1 == nodes
    assert trie.end < 4 * nodes

"""The tree of shared turns against a plain version.

All conversations are made up for these tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from fitlake.llm.conversation_tree import conversation_tree
from fitlake.llm.radix_tree import Full, RadixTree


def plain_tree(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows[node] = (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            sum(b[5] for b in below) if below else 1, sum(b[6] for b in below) + (len(members[node]) - 1) * size,
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(rows.values(), key=repr)


def made_up(seed, count):
    random = np.random.RandomState(seed)
    said = [("user", "hi"), ("assistant", "hello é"), ("user", ""), ("", "hi"), ("user", "x" * 50)]
    out = {int(k) * 7 - 20: [said[i] for i in random.randint(0, 5, random.randint(0, 6))] for k in range(count)}
    out.update({1000 + k: [said[0], said[1], said[0]] for k in range(count)})  # many copies of one conversation
    out[5000] = [said[k % 3] for k in range(300)]
    return out


@pytest.mark.parametrize("run_convs", [10_000, 40, 7])
def test_tree_equals_the_plain_one(spark, run_convs):
    conversations = made_up(3, 120)
    rows = [(c, k, role or None, text or None, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_tree(turns, everyone, run_convs=run_convs).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_tree(conversations)


def test_odd_turns_and_empty_tables(spark):
    rows = [(1, None, "a", "first"), (1, 0, "a", "second"), (1, 0, "a", "second"), (2, 5, "a", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    said = ("a", "first"), ("a", "second"), ("a", "second")
    assert sorted((tuple(r) for r in conversation_tree(turns).collect()), key=repr) == plain_tree({1: list(said), 2: [said[0]]})
    assert conversation_tree(turns.limit(0)).count() == 0


def test_radix_tree_keeps_every_key():
    random, tree, keys = np.random.RandomState(1), RadixTree(), []
    keys = [bytes(random.randint(0, 256, random.randint(0, 5)).tolist()) for _ in range(3000)] + [b"abcdef", b"abcxyz", b"abc"]
    for key in keys:
        tree.insert(key, key)
    assert sorted(v for node, _, _ in tree.nodes() for v in node.values) == sorted(keys)
    assert all(len(v) == end for node, _, end in tree.nodes() for v in node.values)
    assert isinstance(tree.root.children, Full)

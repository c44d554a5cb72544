"""The prefix trie against one built from nested sequences in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from triplake.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[: len(o)] == o for p in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, digest))
    return sorted(found)


def made_up_conversations(dice):
    """Chats made up for the test: copies, edited ends, and one far longer than the others."""
    turn = lambda: (dice.choice(["user", "assistant", ""]), dice.choice(["", "yes", "no 😀", "go on"]))
    known = [[]]
    for _ in range(60):
        start = dice.choice(known)
        known.append(start[: dice.randint(0, len(start))] + [turn() for _ in range(dice.randint(0, 4))])
    return {i * 7: turns for i, turns in enumerate([*known, known[5], known[5], [turn() for _ in range(300)]])}


@pytest.mark.parametrize("limit", [10_000, 8, 1])
def test_matches_plain_trie(spark, limit):
    dice = random.Random(limit)
    conversations = made_up_conversations(dice)
    rows = [(c, i if i else None, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefixes.with_end_digests(prefixes.build(turns, ids, limit)).select(COLUMNS).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_trie(conversations)


def test_empty_table_and_single_conversation(spark):
    turns = spark.createDataFrame([(5, 1, "user", "hi", 0), (None, 1, "user", "hi", 0)], "conv_id long, turn int, role string, text string, node int")
    found = prefixes.with_end_digests(prefixes.build(turns)).select(COLUMNS).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_trie({5: [("user", "hi")]})
    assert prefixes.build(turns.limit(0)).nodes.count() == 0


def test_messages_come_back_in_order_from_memory_and_files():
    dice = random.Random(3)
    records = [(dice.randint(0, 20), dice.randint(-5, 5), i) for i in range(500)]
    waiting = prefixes.Messages(3, limit=40)
    for record in records:
        waiting.put(record)
    keys = sorted({r[:2] for r in records})
    assert [sorted(waiting.take(k)) for k in keys] == [sorted(r[2:] for r in records if r[:2] == k) for k in keys]

"""Trees of conversation beginnings against a plain tree; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from aerofuel.llm.conversation_tree import prefix_tree


def expected(conversations):
    """Nodes of {conv_id: [(role, text), ...]}, built one beginning at a time."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(k) == len(m) + 1 and k[:len(m)] == m for k in members)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_tree_equals_plain_tree(spark, block):
    rng = random.Random(6)
    conversations = {}
    for c in range(80):
        lender = conversations.get(rng.choice([0, 1, c // 2]), [])
        own = [(rng.choice("ua"), rng.choice(["hi", "é?", "", "long text"])) for _ in range(rng.choice([0, 1, 2, 5, 14]))]
        conversations[c] = lender[:rng.randrange(12)] + own
    conversations |= {200 + i: conversations[7] for i in range(30)} | {-5: [("u", "hi")], 300: []}
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 0, "u", "belongs to no conversation", 1))
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_tree(turns, ids, block=block)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(conversations)


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree(none).count() == 0
    ids = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert [tuple(r) for r in prefix_tree(none, ids).collect()] == expected({3: [], 12: []})

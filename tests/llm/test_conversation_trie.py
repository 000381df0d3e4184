"""The tree of common beginnings against one built from all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from cartwheel.llm import conversation_trie, radix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def expected(conversations):
    """Nodes of a dict of conversations, each a tuple of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(map(str, sorted(c for c in members[node] if conversations[c] == node)))
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations: many share their first turns, some are copies, some have no turns or very many."""
    rnd = random.Random(3)
    kinds = [("system", "be brief")] + [(role, text) for role in ("user", "assistant", "") for text in ("", "yes", "no", "é" * 9, "why?")]
    out = {}
    for conv in range(900):
        turns = [kinds[0]] if conv % 3 else []
        turns += [rnd.choice(kinds[:3 + conv % 13]) for _ in range(rnd.choice([0, 1, 2, 3, 6]))]
        out[conv] = tuple(turns) if rnd.random() < 0.9 else out.get(conv // 2, ())
    out[901] = tuple(kinds[1:3] * 700)
    out[902] = out[901][:650]
    return out


@pytest.mark.parametrize("rows_per_tree", [1, 7, 10_000])
def test_nodes_are_those_of_all_beginnings(spark, conversations, rows_per_tree):
    """However the sorted conversations are cut into stretches."""
    rows = [(conv, i, role or None, text or None, 1, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_tree))
    try:
        found = conversation_trie.trie_report(spark.createDataFrame(rows, SCHEMA), everyone).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found), key=str) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "b", 0, ""), (1, 0, "user", "a", 0, ""), (None, 0, "user", "a", 0, ""), (2, 0, "user", "b", 0, ""), (2, 0, "user", "b", 0, "")]
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in nodes.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 1), (2, 2, 1)]
    assert ends.count() == 2
    assert conversation_trie.trie_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_keeps_every_key_in_order():
    """Keys with 1 to 256 different next bytes, so that nodes take each layout."""
    rnd, keys = random.Random(7), {b""}
    for width in (3, 16, 17, 48, 49, 256):
        keys |= {bytes([width % 256, b]) + rnd.randbytes(rnd.randrange(4)) for b in range(width)}
    root = radix_tree.Node(b"")
    for key in rnd.sample(sorted(keys), len(keys)):
        radix_tree.insert(root, key, key)
    found, below = [], [root]
    while below:
        node = below.pop()
        if node.value is not None:
            found.append(node.value)
        below += list(node.ordered())[::-1]
    assert found == sorted(keys)

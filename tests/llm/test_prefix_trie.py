"""The trie of conversations' first turns against a plain version, on chats made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from kirana.llm.prefix_trie import prefix_trie


def plain_trie(rows, silent):
    chats = defaultdict(list, {c: [] for c in silent})
    for c, turn, role, text, _ in rows:
        if c is not None:
            chats[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for c in sorted(chats):
        chats[c] = tuple(t[2:] for t in sorted(chats[c]))
        for d in range(len(chats[c]) + 1):
            members[chats[c][:d]].append(c)
        ends[chats[c]].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, held in members.items():
        words = len(node[-1][1].split(" ")) if node and node[-1][1] else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(held) - 1) * words
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n] if n in children else 0, leaves[n],
                   saved[n], digest(ends[n])) for n, m in members.items())


@pytest.mark.parametrize("height", [2, 3, 8])
def test_every_node(spark, height):
    rnd = random.Random(3)
    rows = []
    for c in range(120):
        said = [rnd.choice(["hi", "how are you", "", None]) for _ in range(rnd.choice((1, 2, 5, 19)))]
        rows += [(c * 100, k, "user" if k % 2 else None, t, 0) for k, t in enumerate(said)]
    rows += [(7, None, "user", "hi", 0), (7, 3, "user", "hi", 0), (7, 3, "user", "hi", 0), (None, 0, "user", "hi", 0)]
    rows += [(-4, 0, "user", "w " * 9_999 + "w", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    silent = spark.createDataFrame([(5,), (0,), (None,)], "conv_id long")
    assert sorted(tuple(r) for r in prefix_trie(table, silent, height).collect()) == plain_trie(rows, [5, 0])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0

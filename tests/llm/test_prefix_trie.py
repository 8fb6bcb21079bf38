"""The trie of conversation beginnings against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from martlet.llm import prefix_trie as trie


def made_up_conversations() -> list[tuple]:
    """Made-up chat turns: shared openings, copies, missing and repeated turns, nulls, and one long conversation."""
    rng = random.Random(5)
    rows = []
    for conv in [*range(0, 60), *range(100, 130), 205, 207, 300, 4096, 9000]:
        for turn in range(rng.choice([1, 1, 2, 3, 4, 7, 8])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "how are you", "fine é🙂", ""])))
    rows += [(301, k, "user", f"line {k // 2}") for k in range(40)]
    rows += [(302, k, "user", f"line {k // 2}") for k in range(37)] + [(302, 37, "user", "other")]
    rows += [(7, None, "user", "first"), (8, 0, None, None), (8, 0, None, None), (9, 1, "user", None), (None, 1, "user", "lost")]
    return rows


def brute_force(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    rebuilt = {c: turns.get(c - c % 100, [])[: (h := crc32(str(c).encode()) % 6)] + own[h:] for c, own in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(rebuilt):
        path = tuple(rebuilt[c])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(found) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(found), len(n), min(members[n[:-1]]) if n else None, len(found), children[n], leaves[n], saved[n],
                   sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, found in members.items())


@pytest.mark.parametrize("span", [4096, 4])
def test_trie_equals_brute_force(spark, monkeypatch, span):
    monkeypatch.setattr(trie, "_PIECE", 3)
    rows = made_up_conversations()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", trie.F.lit("x"))
    turns = trie.cut_lineage(trie.ordered_turns(table))
    got = sorted(map(tuple, trie.prefix_trie(trie.share_beginnings(turns), span).collect()))
    assert got == brute_force(rows)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(trie.share_beginnings(trie.ordered_turns(none))).count() == 0


def test_node_table_is_minimal_and_perfect():
    digests = np.random.default_rng(4).integers(0, 1 << 63, (5000, 2), np.uint64)
    digests[:50, 0] = 7
    table = trie.NodeTable(digests)
    assert sorted(table.slots(digests)) == list(range(5000))
    with pytest.raises(ValueError):
        table.slots(digests + np.uint64(1))

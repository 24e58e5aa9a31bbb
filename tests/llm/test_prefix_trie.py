"""The trie of conversation prefixes against a plain one, on small made-up conversations."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from auditlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, k1 string"


def plain_trie(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, collections.Counter()
    for node in sorted(members, key=len, reverse=True):
        here = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(here) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(here) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows[min(here), len(node), parent, len(here), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


def as_rows(conversations):
    return [(conv, n, role, text, 0, "x") for conv, turns in conversations.items() for n, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shards", [2, 10, 1000])
def test_matches_a_plain_trie(spark, monkeypatch, shards):
    monkeypatch.setattr(prefix_trie, "SHARDS", shards)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 3)
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 4)
    draw = random.Random(shards)
    conversations = {c * 3 - 20: [("user", draw.choice(["a", "bb", ""])) for _ in range(draw.randrange(1, 9))] for c in range(60)}
    conversations |= {1000 + c: [("user", "hot"), ("assistant", "same answer")] for c in range(40)}
    conversations[5000] = [("user", str(n)) for n in range(50)]
    found = prefix_trie.conversation_prefixes(spark.createDataFrame(as_rows(conversations), SCHEMA)).collect()
    assert collections.Counter(map(tuple, found)) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [
        (None, 1, "user", "nobody's", 0, "x"), (1, None, None, None, None, None), (1, 5, "user", "later", 0, "x"), (1, 5, "user", "later", 0, "x"),
        (2, 0, "", "", 0, "x"), (3, 1, "user", "long " * 50_000, 0, "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(9,), (1,), (None,)], "conv_id long")
    wanted = {1: [("", ""), ("user", "later"), ("user", "later")], 2: [("", "")], 3: [("user", "long " * 50_000)], 9: []}
    assert collections.Counter(map(tuple, prefix_trie.conversation_prefixes(turns, ids).collect())) == plain_trie(wanted)
    assert prefix_trie.conversation_prefixes(turns.limit(0)).count() == 0


def test_queue_keeps_order_when_it_spills():
    queue, draw = prefix_trie.SpillingQueue(limit=10), random.Random(1)
    waiting, popped = [], []
    for _ in range(2000):
        if waiting and draw.random() < 0.4:
            waiting.sort()
            assert queue.first() == waiting[0]
            popped.append(queue.pop())
            assert popped[-1] == waiting.pop(0)
        else:
            item = (draw.randrange(500), draw.random())
            queue.push(item)
            waiting.append(item)
    assert [queue.pop() for _ in waiting] == sorted(waiting) and queue.first() is None

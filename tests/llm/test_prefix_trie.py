"""The trie of conversation openings against one built in memory; all turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from staffline.llm import prefix_trie as module
from staffline.llm.prefix_trie import conversation_turns, prefix_trie

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, key STRING, digest STRING"


def plain(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(own) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(map(str, sorted(k for k in own if len(conversations[k]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def in_order(turns):
    found = defaultdict(list)
    for key, turn, role, text in turns:
        if key is not None:
            found[key].append((turn is not None, turn or 0, role or "", text or ""))
    return {key: [t[2:] for t in sorted(rows)] for key, rows in found.items()}


def trie(spark, turns):
    table = spark.createDataFrame([(*t, "k", "d") for t in turns], SCHEMA).repartition(5)
    return Counter(map(tuple, prefix_trie(conversation_turns(table)).collect()))


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(8)
    hello = [(0, "user", "hello"), (1, "assistant", "how can I help?")]
    rows = []
    for key in rng.sample(range(-3000, 200_000), 400):
        own = hello[: rng.randint(0, 2)] if rng.random() < 0.7 else []
        own = own + [(len(own) + k, rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "", None, "long " * 50])) for k in range(rng.randint(0 if own else 1, 6))]
        rows += [(key, *t) for t in own]
    rows += [(999_999, 5, "user", "last"), (999_999, None, "user", "first"), (999_999, 5, "user", "last"), (None, 0, "user", "nobody's")]
    return rows


def test_every_node_matches(spark, turns):
    assert trie(spark, turns) == plain(in_order(turns))


def test_a_crowded_sketch_changes_nothing(spark, turns, monkeypatch):
    monkeypatch.setattr(module, "CELL_BITS", (7, 7))
    assert trie(spark, turns) == plain(in_order(turns))


def test_conversations_without_turns_and_no_conversations(spark):
    schema = "key BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
    empty = spark.createDataFrame([(4, []), (2, None), (3, [("user", "x")])], schema)
    assert Counter(map(tuple, prefix_trie(empty).collect())) == plain({4: [], 2: [], 3: [("user", "x")]})
    assert prefix_trie(spark.createDataFrame([], schema)).collect() == []

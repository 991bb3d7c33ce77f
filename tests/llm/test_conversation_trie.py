"""The prefix trie against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from bedwatch.llm import conversation_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int, key string"


def plain_trie(conversations):
    """``conversations``: id to list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {n: [m for m in members if m[:-1] == n and m] for n in members}
    out = []

    def walk(node):
        leaves, saved = (0, 0) if children[node] else (1, 0)
        for child in children[node]:
            more = walk(child)
            leaves, saved = leaves + more[0], saved + more[1]
        if node:
            saved += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if conversations:
        walk(())
    return out


@pytest.mark.parametrize("block", [2, 8])
def test_nodes_match_a_plain_walk(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(conversation_trie, "IDS_AT_A_TIME", 3)
    rng = random.Random(block)
    # Made up: chat turns with few texts, so that many openings are shared; copies, a long one, nulls and silent ones.
    talk = {i: [("user" if d % 2 else None, rng.choice(["hi", "hi there", None])) for d in range(rng.choice([1, 2, 3, 5, 9]))] for i in range(-3, 40)}
    talk |= {i: talk[1] for i in range(50, 60)} | {70: [("user", "a b c")] * 21, 71: [("user", "a b c")] * 20 + [("user", "x")]}
    rows = [(c, d or None, role, text, 1, "x") for c, turns in talk.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "x")], SCHEMA).repartition(5)
    silent = spark.createDataFrame([(80,), (1,), (-9,), (None,)], "conv_id bigint")
    told = {c: [(role or "", text or "") for role, text in turns] for c, turns in talk.items()}
    found = [tuple(r) for r in conversation_trie.prefix_trie(turns, silent).collect()]
    assert sorted(found, key=str) == sorted(plain_trie(told | {80: [], -9: []}), key=str)


def test_no_conversation_no_node(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []

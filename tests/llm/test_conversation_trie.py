"""The conversation trie against nodes listed one by one, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from vitrine.llm.conversation_trie import conversation_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, words int"


def _expected(conversations):
    """All nodes of {conv_id: [(role, text), ...]}, by the turns that lead to them."""
    paths = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {p: sorted(c for c, turns in conversations.items() if tuple(turns[:len(p)]) == p) for p in paths}
    saved = {p: (len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p in paths}
    leaf = {p: not any(q[:-1] == p for q in paths if q) for p in paths}
    out = []
    for p in paths:
        under = [q for q in paths if q[:len(p)] == p]
        ends = ",".join(str(c) for c in members[p] if len(conversations[c]) == len(p))
        out.append((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), sum(q[:-1] == p for q in paths if q),
                    sum(leaf[q] for q in under), sum(saved[q] for q in under), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _found(nodes):
    return sorted((tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                   "saved_tokens", "ends_sha256").collect()), key=str)


@pytest.mark.parametrize("container_size", [1, 4, 2000])
def test_nodes_equal_those_listed_one_by_one(spark, container_size):
    rng = random.Random(11)
    conversations = {}
    for c in range(-20, 5000, 40):
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "a b", "a\nb c"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
        conversations[c] = rng.choice([turns, [("user", "a b")] * 3 + turns, [("user", "a b")] * 2])
    rows = [(c, None if t == 0 else t, role or None, text or None, "x", 9) for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "of no conversation", None, None)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    assert _found(conversation_trie(spark.createDataFrame(rows, TURNS), ids, container_size)) == _expected(conversations)


def test_long_conversation_and_role_text_borders(spark):
    conversations = {1: [("user", "hi")] * 400, 2: [("user", "hi")] * 399 + [("use", "rhi")], 3: [("ab", "c")], 4: [("a", "bc")]}
    rows = [(c, t, role, text, None, None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    nodes = conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([], "conv_id bigint"))
    assert _found(nodes) == _expected(conversations)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id bigint")).isEmpty()

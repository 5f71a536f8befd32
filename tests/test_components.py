"""Connected components against a plain union-find, and on a long chain."""

from __future__ import annotations

import random

from vitrine.operators import components
from vitrine.operators.components import connected_components


def _expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def _found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    found = {r.node: r.root for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_graph_with_repeats_loops_and_nulls(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    links += links[:20] + [(7, 7), (None, 3), (4, None)]
    assert _found(spark, links) == _expected(links)


def test_no_links(spark):
    assert _found(spark, []) == {}


def test_chain_of_a_thousand_settles_in_few_turns(spark, monkeypatch):
    order = list(range(1001))
    random.Random(1).shuffle(order)
    turns = []
    step = components._hand_up
    monkeypatch.setattr(components, "_hand_up", lambda links: turns.append(1) or step(links))
    found = _found(spark, list(zip(order, order[1:])))
    assert len(found) == 1001 and set(found.values()) == {0}
    assert len(turns) <= 30

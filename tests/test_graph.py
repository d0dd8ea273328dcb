import random
from collections import deque

import pytest

from aisle.operators.graph import chain_depths, transitive_closure


def _bfs_closure(edges):
    adj = {}
    for p, c in edges:
        adj.setdefault(p, set()).add(c)
    out = {}
    for start in adj:
        seen = {}
        queue = deque([(c, 1) for c in adj[start]])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            for nxt in adj.get(node, ()):
                queue.append((nxt, d + 1))
        for node, d in seen.items():
            out[(start, node)] = d
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_closure_matches_breadth_first_search(spark, seed):
    rnd = random.Random(seed)
    edges = {(rnd.randint(1, 15), rnd.randint(1, 15)) for _ in range(25)}
    df = spark.createDataFrame(sorted(edges), "parent bigint, child bigint")
    got = {(r["ancestor"], r["descendant"]): r["distance"]
           for r in transitive_closure(spark, df).collect()}
    assert got == _bfs_closure(edges)


def test_chain_depths_stop_at_missing_parents_and_loops(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 4)]
    df = spark.createDataFrame(rows, "id bigint, parent_id bigint")
    got = {r["id"]: r["depth"] for r in chain_depths(spark, df).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: None, 5: None, 6: None, 7: None}

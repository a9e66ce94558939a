"""Graph jobs against dense linear algebra and a plain breadth-first search."""

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from kestrel.plans import graph
from kestrel.plans.graph import edge_rows, rank_vertices, separate_vertices, vertex_ids, vertex_rank, vertex_separation
from kestrel.sources.tables import stream_source
from tests.conftest import data_dir

GRAPHS = {  # invented: a ring, a chain into a sink with repeats and loops, parts without a path, and chance
    "ring": (range(5), [(k, (k + 1) % 5) for k in range(5)]),
    "sink": (range(4), [(0, 1), (0, 1), (0, 0), (1, 2), (2, 3)]),
    "apart": (range(9), [(0, 1), (1, 0), (5, 6), (6, 7)]),
    "no edges": (range(3), []),
    "chance": (range(60), [(min(random.Random(k).randrange(60), 40), random.Random(-k).randrange(60)) for k in range(150)]),
}


def solved(ids, edges, damping=0.85):
    at, n = {v: k for k, v in enumerate(ids)}, len(ids)
    out = defaultdict(int)
    for a, _ in edges:
        out[a] += 1
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[at[b], at[a]] += 1 / out[a]
    for v in ids:
        if not out[v]:
            moves[:, at[v]] = 1 / n
    return np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))


def searched(ids, edges):
    near = {v: set() for v in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    hub = min(ids, key=lambda v: (-len(near[v]), v))
    hops, queue = {hub: 0}, deque([hub])
    while queue:
        v = queue.popleft()
        for w in near[v] - hops.keys():
            hops[w] = hops[v] + 1
            queue.append(w)
    return {v: hops.get(v) for v in ids}


def check(ranks, hops, ids, edges):
    got = {r.vertex_id: r.rank for r in ranks.collect()}
    assert sorted(got) == sorted(ids) and abs(sum(got.values()) - 1) < 1e-9
    assert np.allclose([got[v] for v in ids], solved(ids, edges), rtol=1e-6, atol=0)
    assert {r.vertex_id: r.hops for r in hops.collect()} == searched(ids, edges)


@pytest.mark.parametrize("name", GRAPHS)
def test_small_graphs(spark, name):
    ids, edges = GRAPHS[name]
    vertices = spark.createDataFrame([(v,) for v in ids], "vertex_id long")
    links = spark.createDataFrame(edges, "src long, dst long")
    check(rank_vertices(vertices, links), separate_vertices(vertices, links), list(ids), edges)


def test_given_graph(spark):
    base = data_dir("sf0.01")
    rows = edge_rows(stream_source(spark, base, "edges"))
    ids = [r.vertex_id for r in vertex_ids(stream_source(spark, base, "vertices"), rows).collect()]
    check(vertex_rank(spark, base), vertex_separation(spark, base), ids, [tuple(r) for r in rows.collect()])


def test_rounds_broadcast_no_weights(spark, monkeypatch):
    plans, keep = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda rows, name: plans.append((name, rows._jdf.queryExecution().executedPlan().toString())) or keep(rows, name))
    ids, edges = GRAPHS["ring"]
    rank_vertices(spark.createDataFrame([(v,) for v in ids], "vertex_id long"), spark.createDataFrame(edges, "src long, dst long"), error=0.9)
    rounds = [plan for name, plan in plans if name == "graph-weights" and "Join" in plan]
    assert rounds and not any("Broadcast" in plan for plan in rounds)

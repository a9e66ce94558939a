"""Hard negatives against scores of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives
from kestrel.llm.hard_negatives import (TreeScores, embedding_hard_negatives, inner_products, mine_hard_negatives,
                                        spanning_tree)
from kestrel.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "id long, label long, vector array<long>"


def all_pairs(rows, is_anchor, percent=80):
    """Every anchor scored with every row, in whole numbers of any size."""
    out = []
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scored = [(-sum(p * q for p, q in zip(x, y)), b, other) for b, other, y in rows if b != a and len(x) == len(y)]
        scored.sort()
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            near = [(-t, n) for t, n, other in scored if other != label and percent * -s <= 100 * -t <= 100 * -s][:5]
            out += [(a, p, k, n, -s, t) for k, (t, n) in enumerate(near, 1)]
    return sorted(out)


def test_embeddings_match_all_pairs(spark):
    base = data_dir("sf0.01")
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [int(np.floor(256 * float(v))) for v in r.embedding])
            for r in read_table(spark, base, "embeddings").collect()]
    got = sorted(tuple(r) for r in embedding_hard_negatives(spark, base).collect())
    assert got and got == all_pairs(rows, lambda i: i % 100 == 0)


def test_small_numbers_with_ties_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 4)
    draw = random.Random(5)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), [draw.randint(-3, 3) for _ in range(draw.choice([3, 3, 2]))]) for i in range(300)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == all_pairs(rows, lambda i: i % 10 == 0)


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [2, 1]), (1, 1, [3, 0]), (1, 1, [3, 0]), (2, 2, [2, 1]), (3, None, [2, 1]), (4, 2, None),
            (5, 2, [None, 1]), (6, 2, []), (None, 2, [2, 1])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", width string")
    got = mine_hard_negatives(table, F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 6, 5)]
    assert mine_hard_negatives(table.limit(0), F.col("id") == 0).count() == 0


def test_scores_beyond_doubles_are_exact():
    rows = np.array([[(1 << 31) + 1, 1], [1 << 62, 1 << 62]], np.int64)
    assert inner_products(rows, np.array([(1 << 31) - 1, 0])).tolist() == [(1 << 62) - 1, (1 << 63) - 1]


@pytest.mark.parametrize("seed", range(5))
def test_ranges_hold_every_score(seed):
    draw = np.random.default_rng(seed)
    anchors, rows = draw.integers(-200, 200, (20, 8)), draw.integers(-200, 200, (50, 8))
    tree = TreeScores(anchors, rows)
    for anchor in tree.order:
        low, high = tree.ranges(anchor)
        exact = rows @ anchors[anchor]
        assert (low <= exact).all() and (exact <= high).all()
        tree.score(anchor, np.flatnonzero(draw.random(50) < 0.5))


def test_spanning_tree_has_least_length():
    order, parent, length = spanning_tree(np.array([[0.0], [10.0], [1.0], [11.0], [3.0]]))
    assert length.sum() == 1 + 2 + 7 + 1 and order[0] == 0 and parent[3] == 1

"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Scores are inner products of whole numbers.  Anchors of a block form a minimum spanning tree
over their distances.  If a row's score at a parent lies in [low, high], its score at the child
lies in [low - d * n, high + d * n], where d is the length of the edge and n the row's norm.
Only rows whose range meets the window that the child looks for are scored again.

Rows and anchors are kept in blocks of one label and vector length, so one busy label spreads
over many blocks, and every task handles one block of anchors and one of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.store import in_batches, stored
from kestrel.sources.tables import read_table

ANCHOR_BLOCK, ROW_BLOCK = 256, 4096
#: Whole numbers up to here are exact as doubles.
EXACT = float(1 << 53)
BEST_SCHEMA = "anchor_id long, other_id long, score long"
MINED_SCHEMA = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prim's order of the points, each one's parent (the first is its own) and the edge's length."""
    n = len(points)
    order, parent, length = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, np.inf)
    length[0], waiting = 0.0, np.ones(n, bool)
    for k in range(n):
        at = int(np.argmin(np.where(waiting, length, np.inf)))
        order[k], waiting[at] = at, False
        away = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        nearer = waiting & (away < length)
        parent[nearer], length[nearer] = at, away[nearer]
    return order, parent, length


def inner_products(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact scores of whole numbers held as int64.  Those beyond 64 bits become the nearest bound."""
    largest = float(np.abs(rows.astype(np.float64)).max(initial=0)) * float(np.abs(anchor.astype(np.float64)).max(initial=0))
    if largest * rows.shape[1] < EXACT:
        return (rows.astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
    exact = rows.astype(object) @ anchor.astype(object)
    return np.array([min(max(x, -(1 << 63)), (1 << 63) - 1) for x in exact], np.int64)


class TreeScores:
    """Scores of one block of rows at one anchor after the other, parents first.

    :meth:`ranges` bounds the scores at the next anchor; :meth:`score` makes some of them exact.
    """

    def __init__(self, anchors: np.ndarray, rows: np.ndarray):
        self.anchors, self.rows = anchors, rows
        wide = rows.astype(np.float64)
        self.norms = np.sqrt((wide ** 2).sum(axis=1))
        self.order, self.parent, self.length = spanning_tree(anchors.astype(np.float64))
        self.sizes = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1))
        self.low, self.high = (np.zeros((len(anchors), len(rows))) for _ in range(2))

    def ranges(self, anchor: int) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that each row can have, with room for rounding."""
        if anchor == self.order[0]:
            reach = self.sizes[anchor] * self.norms
            low, high = -reach, reach
        else:
            reach = self.length[anchor] * self.norms
            low, high = self.low[self.parent[anchor]] - reach, self.high[self.parent[anchor]] + reach
        room = 1 + 1e-9 * (np.abs(low) + np.abs(high) + self.sizes[anchor] * self.norms)
        self.low[anchor], self.high[anchor] = low - room, high + room
        return self.low[anchor], self.high[anchor]

    def score(self, anchor: int, chosen: np.ndarray) -> np.ndarray:
        scores = inner_products(self.rows[chosen], self.anchors[anchor])
        self.low[anchor, chosen] = self.high[anchor, chosen] = scores
        return scores


def best_rows(tree: TreeScores, anchor_ids: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, row, score) of the ``k`` best other rows of each anchor in the block, ties by id."""
    for anchor in tree.order:
        low, high = tree.ranges(anchor)
        other = row_ids != anchor_ids[anchor]
        sure = low[other]
        least = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) > k else -np.inf
        chosen = np.flatnonzero(other & (high >= least))
        scores = tree.score(anchor, chosen)
        for at in np.lexsort((row_ids[chosen], ~scores))[:k]:
            yield int(anchor_ids[anchor]), int(row_ids[chosen[at]]), int(scores[at])


def windows_met(tree: TreeScores, anchor_ids: np.ndarray, row_ids: np.ndarray, positives: list[list[tuple[int, int]]],
                k: int, percent: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor, positive, row, positive's score, row's score) of the ``k`` best rows of the block in
    each positive's window: from ``percent`` % of its score up to that score."""
    for anchor in tree.order:
        low, high = tree.ranges(anchor)
        wanted = [(p, s) for p, s in positives[anchor] if percent * s <= 100 * s]
        if not wanted:
            continue
        top, floor = max(s for _, s in wanted), min(-(-percent * s // 100) for _, s in wanted)
        chosen = np.flatnonzero((high >= floor) & (low <= top))
        scores = tree.score(anchor, chosen)
        order = np.lexsort((row_ids[chosen], ~scores))
        chosen, scores = row_ids[chosen[order]], scores[order]
        for positive, score in wanted:
            first = int(np.searchsorted(~scores, ~score))  # ~x falls as x rises, without overflow
            for at in range(first, min(first + k, len(scores))):
                if 100 * int(scores[at]) < percent * score:
                    break
                yield int(anchor_ids[anchor]), positive, int(chosen[at]), score, int(scores[at])


def _blocks(rows: DataFrame, size: int, extra: list[str]) -> DataFrame:
    """Rows (id, label, width, vector) in blocks of about ``size`` with one label and width each."""
    kind = ["label", "width"]
    counts = rows.groupBy(*kind).agg(F.ceil(F.count("*") / size).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return rows.join(counts, kind).groupBy(*kind, part.alias("part")).agg(
        F.collect_list(F.struct("id", "vector", *extra)).alias("members")).select(
        *kind, F.col("members.id").alias("ids"), F.flatten("members.vector").alias("vectors"),
        *[F.col(f"members.{c}").alias(c) for c in extra])


def _met(anchors: DataFrame, rows: DataFrame, same_label: bool) -> DataFrame:
    """Each block of anchors beside each block of rows of its own label, or of all others.

    The anchors are the stated queries: their blocks are sent to every block of rows.
    """
    numbered = rows.withColumnRenamed("ids", "row_ids").withColumnRenamed("vectors", "row_vectors")
    if same_label:
        return anchors.join(numbered, ["label", "width"]).drop("label")
    labels = rows.select(F.col("label").alias("other"), "width").distinct()
    sent = anchors.join(labels, "width").where("label <> other")
    return sent.join(numbered.withColumnRenamed("label", "other"), ["other", "width"]).drop("label", "other")


def _tree_of(row: pa.RecordBatch) -> tuple[TreeScores, np.ndarray, np.ndarray]:
    ids, row_ids = (row.column(c).flatten().to_numpy() for c in ("ids", "row_ids"))
    width = row.column("width")[0].as_py()
    anchors, rows = (row.column(c).flatten().to_numpy().reshape(-1, width) for c in ("vectors", "row_vectors"))
    return TreeScores(anchors, rows), ids, row_ids


def _per_pair(pairs: DataFrame, function, schema: str) -> DataFrame:
    """``function`` of every row (one anchor block and one row block), as rows of ``schema`` (all long)."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = np.array(list(function(batch.slice(k, 1))), np.int64).reshape(-1, len(names))
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], names)
    return pairs.transform(in_batches, run, schema)


def _first(rows: DataFrame, k: int, by: list[str], score: str, tie: str) -> DataFrame:
    """The ``k`` best rows per group, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """Hard negatives of each anchor among ``rows`` (id, label, vector: whole numbers).

    An anchor's positives are the ``positives`` rows of its label with the highest scores, itself
    left out.  For each, the ``negatives`` highest rows of other labels come out that score from
    ``percent`` % of the positive's score up to all of it.  Ties go to the smaller id.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null id, label, vector or component, or with an empty vector, take no part, and
    vectors of different lengths don't meet.  Of rows with the same id, the one with the smallest
    (label, vector) counts.  Scores beyond 64 bits are held at the bound.  Other columns are ignored.
    """
    sound = F.coalesce(F.size("vector") > 0, F.lit(False)) & ~F.exists("vector", F.isnull)
    known = stored(rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                               is_anchor.alias("anchor"))
                   .where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
                   .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r"))
                   .select("id", "r.*").withColumn("width", F.size("vector")), "vectors")
    row_blocks = stored(_blocks(known, ROW_BLOCK, []), "row-blocks")
    anchors = known.where("anchor")

    def nearest(pair: pa.RecordBatch) -> Iterator[tuple]:
        return best_rows(*_tree_of(pair), positives)

    same = _per_pair(_met(_blocks(anchors, ANCHOR_BLOCK, []), row_blocks, same_label=True), nearest, BEST_SCHEMA)
    chosen = _first(same, positives, ["anchor_id"], "score", "other_id").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("other_id", "score")).alias("wanted"))
    asking = stored(_blocks(anchors.join(chosen, "id"), ANCHOR_BLOCK, ["wanted"]), "anchor-blocks")

    def between(pair: pa.RecordBatch) -> Iterator[tuple]:
        wanted = [[(p["other_id"], p["score"]) for p in each] for each in pair.column("wanted")[0].as_py()]
        return windows_met(*_tree_of(pair), wanted, negatives, percent)

    mined = _per_pair(_met(asking, row_blocks, same_label=False), between, MINED_SCHEMA)
    return _first(mined, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives from the whole ``embeddings`` table for every hundredth vector.

    Components are scaled by 256 and rounded down.  Labels of every seventh vector move on by one,
    which stands for noise in the labels.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, base, "embeddings").where(F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").alias("id"), moved.alias("label"), F.transform(x, lambda v: F.floor(v * 256)).alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)

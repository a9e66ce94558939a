"""Near copies among embeddings, found by hashing to points of the E8 lattice.

Each table projects a unit vector to eight random orthogonal directions and decodes the
result to the nearest lattice point.  A vector is stored under its own cell and asks for its
neighbours' cells too.  Vectors that meet in any table are compared by cosine in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.store import in_batches, stored
from kestrel.llm.words import mix
from kestrel.sources.tables import read_table

TABLES = 6
#: Lattice units for the length of a projected random unit vector.
SCALE = 2.0


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    near[odd, worst[odd]] += np.where(off[odd, worst[odd]] < 0, -1, 1)
    return near


def nearest_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, doubled to whole numbers, and the nearest of the other coset."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    first = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    pick = lambda a, b: (2 * np.where(first[:, None], a, b)).astype(np.int64)
    return pick(whole, half), pick(half, whole)


def directions(width: int, table: int) -> np.ndarray:
    """Eight orthonormal directions (fewer where vectors are shorter), the same in every task."""
    drawn = np.random.default_rng(table).normal(size=(width, max(width, 8)))
    return np.linalg.qr(drawn)[0][:, :8] * SCALE * np.sqrt(width / min(width, 8))


def _keys(cells: np.ndarray, labels: np.ndarray, table: int) -> np.ndarray:
    key = mix(labels.astype(np.int64).view(np.uint64) + np.uint64(table << 40))
    for k in range(cells.shape[1]):
        key = mix(key + cells[:, k].view(np.uint64))
    return key.view(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def _hashed(nodes: DataFrame, tables: int) -> DataFrame:
    """(node, key, home): the cells of every vector, of any length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch.column("width"))
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                x = _matrix(rows.column("embedding"), int(width))
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                ids, labels = np.asarray(rows.column("node")), np.asarray(rows.column("label"))
                for table in range(tables):
                    flat = x @ directions(int(width), table)
                    padded = np.zeros((len(flat), 8))
                    padded[:, :flat.shape[1]] = flat
                    for home, cells in zip((True, False), nearest_cells(padded)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids), pa.array(_keys(cells, labels, table)), pa.array(np.full(len(ids), home))],
                            ["node", "key", "home"])
    return nodes.transform(in_batches, run, "node long, key long, home boolean")


def _close(pairs: DataFrame, cosine: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch.column("width"))
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                x, y = (_matrix(rows.column(c), int(width)) for c in ("x", "y"))
                x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
                same = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)) >= cosine
                yield rows.select(["a", "b"]).filter(pa.array(same))
    return pairs.transform(in_batches, run, "a long, b long")


def near_vectors(rows: DataFrame, cosine: float = 0.98, tables: int = TABLES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``rows`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and their cosine is ``cosine`` or more.  A null
    or zero vector, one with null or non-finite parts, or one without label links with
    nothing, nor do vectors of different lengths.  component_id is the smallest vec_id
    reachable, and kept marks the row that has it.  Equal vectors of a label are hashed and
    compared once and then counted, so large groups of copies make no pairs.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
             & F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
             & F.coalesce(F.exists(vector, lambda v: v != 0), F.lit(False)))
    every = stored(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", sound.alias("sound"))
                   .withColumn("node", F.xxhash64("label", "embedding")), "vectors")
    nodes = stored(every.where("sound").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id")).withColumn("width", F.size("embedding")), "distinct-vectors")

    cells = stored(_hashed(nodes.select("node", "label", "embedding", "width"), tables), "cells")
    home = cells.where("home").select("key", F.col("node").alias("b"))
    met = cells.select("key", F.col("node").alias("a")).join(home, "key").where("a <> b")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = nodes.select(F.col("node").alias("a"), F.col("embedding").alias("x"), "width")
    right = nodes.select(F.col("node").alias("b"), F.col("embedding").alias("y"), F.col("width").alias("other"))
    links = stored(_close(pairs.join(left, "a").join(right, "b").where("width = other").select("a", "b", "x", "y", "width"),
                          cosine), "vector-links")

    both = links.union(links.select("b", "a")).toDF("node", "other")
    partners = (both.join(nodes.select(F.col("node").alias("other"), "copies"), "other")
                .groupBy("node").agg(F.sum("copies").alias("partners")))
    groups = nodes.select("node", "copies", "first_id").join(components(links), "node", "left").join(partners, "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    lowest = groups.groupBy("component").agg(F.min("first_id").alias("lowest"))
    found = groups.join(lowest, "component").select(
        "node", F.lit(True).alias("sound"), "lowest", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n"))
    return every.select("vec_id", "node", "sound").join(found, ["node", "sound"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("sound"), F.col("lowest")).otherwise(F.col("vec_id")).alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies over the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, base, "embeddings"))

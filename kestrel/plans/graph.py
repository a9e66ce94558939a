"""The property graph of the vertex and edge lines: how central its vertices are, and how far apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import integer_or_null
from kestrel.operators.storage import stored
from kestrel.sources.tables import stream_source


def edge_rows(lines: DataFrame) -> DataFrame:
    """(src, dst) of each valid ``src,dst,number`` line."""
    f = F.split("line", ",", -1)
    rows = lines.select(F.size(f).alias("n"), integer_or_null(F.get(f, 0)).alias("src"), integer_or_null(F.get(f, 1)).alias("dst"),
                        integer_or_null(F.get(f, 2), "int").alias("value"))
    return rows.where("n = 3 and src is not null and dst is not null and value is not null").select("src", "dst")


def vertex_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex_id), once each: ids of valid ``id|name|number`` lines and both ends of ``edges``."""
    f = F.split("line", r"\|", -1)
    named = vertices.select(F.size(f).alias("n"), integer_or_null(F.get(f, 0)).alias("vertex_id"),
                            integer_or_null(F.get(f, 2), "int").alias("value"))
    named = named.where("n = 3 and vertex_id is not null and value is not null").select("vertex_id")
    return named.union(edges.select("src")).union(edges.select("dst")).distinct()


def rank_vertices(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, error: float = 1e-6) -> DataFrame:
    """(vertex_id, rank): the share of time that a walker spends at each vertex.

    The walker follows an edge with probability ``damping`` and else jumps anywhere, as it does
    where no edge leaves.  ``edges`` (src, dst) may repeat.  Ranks are positive, sum to 1, and
    have a relative error of at most ``error``.

    With w0 = 1 everywhere and w(k+1) the weight that w(k) sends along the edges times
    ``damping``, ranks are in proportion to w0 + w1 + ...: jumps only scale the sum.  What is
    still to come is at most damping / (1 - damping) times the last round's total, and every
    sum is 1 or more, so the rounds end once that bound is small enough.
    """
    shares = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    out = shares.groupBy("src").agg(F.sum("n").alias("out"))
    shares = stored(shares.join(out, "src").select("src", "dst", (F.col("n") * damping / F.col("out")).alias("share")), "graph-edges")
    # the rounds are many, and a broadcast in each would pass all weights through the driver as often
    shares = shares.hint("merge")
    weight = stored(vertices.select("vertex_id", F.lit(1.0).alias("weight")), "graph-weights")
    weights, left = [weight], float("inf")
    while left > error / 4:
        sent = weight.withColumnRenamed("vertex_id", "src").join(shares, "src")
        weight = stored(sent.groupBy(F.col("dst").alias("vertex_id")).agg(F.sum(F.col("weight") * F.col("share")).alias("weight")),
                        "graph-weights")
        weights.append(weight)
        left = (weight.agg(F.sum("weight")).first()[0] or 0.0) * damping / (1 - damping)
    summed = stored(reduce(DataFrame.union, weights).groupBy("vertex_id").agg(F.sum("weight").alias("weight")), "graph-ranks")
    return summed.select("vertex_id", (F.col("weight") / summed.agg(F.sum("weight")).scalar()).alias("rank"))


def vertex_rank(spark: SparkSession, base: str) -> DataFrame:
    """How central each vertex is in the links of the property graph."""
    edges = edge_rows(stream_source(spark, base, "edges"))
    return rank_vertices(vertex_ids(stream_source(spark, base, "vertices"), edges), edges)


def separate_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex_id, hops): the fewest links between each vertex and the one with the most distinct
    neighbours (the least id of several); null where no path leads.  Links work both ways."""
    links = edges.where("src <> dst")
    links = stored(links.union(links.select("dst", "src")).distinct(), "graph-links")
    degrees = vertices.join(links.groupBy(F.col("src").alias("vertex_id")).agg(F.count("*").alias("n")), "vertex_id", "left")
    hub = degrees.orderBy(F.desc_nulls_last("n"), "vertex_id").limit(1)
    reached = stored(hub.select("vertex_id", F.lit(0).alias("hops")), "graph-reached")
    found, hops = reached, 0
    while not reached.isEmpty():
        # the neighbours of one ring lie in it, in the ring before or in the next one
        near = reached.join(links, F.col("vertex_id") == F.col("src")).select(F.col("dst").alias("vertex_id")).distinct()
        hops += 1
        reached = stored(near.join(found.where(F.col("hops") >= hops - 2), "vertex_id", "left_anti")
                         .withColumn("hops", F.lit(hops)), "graph-reached")
        found = found.union(reached)
    return vertices.join(found, "vertex_id", "left")


def vertex_separation(spark: SparkSession, base: str) -> DataFrame:
    """How many links separate each vertex from the best-connected one."""
    edges = edge_rows(stream_source(spark, base, "edges"))
    return separate_vertices(vertex_ids(stream_source(spark, base, "vertices"), edges), edges)

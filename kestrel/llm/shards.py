"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree splits the heaviest part of the work list along its widest dimension, at the
weighted median (or third) that leaves each side with its share of the bytes.  All nodes of
a level are split together: a few passes of small histograms close in on the cuts, so the
only thing that reaches the driver is at most BUCKETS sums a node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.store import stored
from kestrel.sources.tables import read_table

BUCKETS = 4096
#: Rows of a shard are numbered in this many parts, so that no task numbers a whole shard.
PARTS = 1024
#: A cut moves by up to this share of a shard's bytes to keep rows of one group together.
SLACK = 0.005
#: Bits of a key below its coordinate, and of those the bits that tell rows of a group apart.
LOW_BITS, ROW_BITS = 46, 16


@dataclass
class Node:
    """A part of the tree that holds ``shards`` shards from number ``first`` on."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int = 0
    left: "Node | None" = None
    right: "Node | None" = None

    def place(self, leaf) -> Column:
        """The value of ``leaf(node)`` for the leaf that a row's keys lead to."""
        if self.left is None:
            return F.lit(leaf(self))
        return F.when(F.col(self.dimension) < self.cut, self.left.place(leaf)).otherwise(self.right.place(leaf))


def key_of(coordinate: Column, group: Column, row: Column) -> Column:
    """A sortable key: a coordinate from 0 to 65,535, then the group's hash, then the row's."""
    return (F.shiftleft(coordinate.cast("long"), LOW_BITS)
            + F.shiftleft(F.pmod(group, F.lit(1 << (LOW_BITS - ROW_BITS))), ROW_BITS)
            + F.pmod(row, F.lit(1 << ROW_BITS)))


def _choose(nodes: list[Node], value) -> Column:
    """A column with ``value(node)`` for each row's ``node``."""
    out = F.lit(None).cast("long")
    for node in nodes:
        out = F.when(F.col("node") == node.first, F.lit(value(node))).otherwise(out)
    return out


def _split(points: DataFrame, root: Node, nodes: list[Node], dimensions: list[str], spread: dict) -> None:
    placed = points.withColumn("node", root.place(lambda n: n.first))
    found = {r["node"]: r for r in placed.groupBy("node").agg(
        F.sum("weight").alias("weight"), *[f(d).alias(f"{s}_{d}") for d in dimensions
                                           for s, f in (("low", F.min), ("high", F.max))]).collect()}
    search = {}
    for node in nodes:
        own = found.get(node.first)
        wide = {d: own[f"high_{d}"] - own[f"low_{d}"] if own else 0 for d in dimensions}
        if node is root:
            spread.update({d: max(w, 1) for d, w in wide.items()})
        node.dimension = max(dimensions, key=lambda d: wide[d] / spread[d])
        total = float(own["weight"]) if own else 0.0
        low = own[f"low_{node.dimension}"] >> ROW_BITS << ROW_BITS if own else 0
        high = (own[f"high_{node.dimension}"] + (1 << ROW_BITS)) >> ROW_BITS << ROW_BITS if own else 1
        search[node.first] = [low, high, total * (node.shards // 2) / node.shards, SLACK * total / node.shards]
    open_nodes = [n for n in nodes if n.first in found]
    key = F.lit(None).cast("long")
    for node in open_nodes:
        key = F.when(F.col("node") == node.first, F.col(node.dimension)).otherwise(key)
    placed = placed.select("node", "weight", key.alias("key"))
    while open_nodes:
        def step(node):
            low, high = search[node.first][:2]
            width = -(-(high - low) // BUCKETS)
            return width if high - low <= 1 << ROW_BITS else -(-width >> ROW_BITS << ROW_BITS) or 1 << ROW_BITS
        steps = {n.first: max(1, step(n)) for n in open_nodes}
        low = _choose(open_nodes, lambda n: search[n.first][0])
        high = _choose(open_nodes, lambda n: search[n.first][1])
        bucket = F.floor((F.col("key") - low) / _choose(open_nodes, lambda n: steps[n.first]))
        sums = (placed.where((F.col("key") >= low) & (F.col("key") < high))
                .groupBy("node", bucket.alias("bucket")).agg(F.sum("weight").alias("weight")).collect())
        still = []
        for node in open_nodes:
            low, high, target, slack = search[node.first]
            width, done = steps[node.first], 0.0
            for bucket_no, weight in sorted((r["bucket"], float(r["weight"])) for r in sums if r["node"] == node.first):
                if done + weight >= target:
                    break
                done += weight
            below, above = target - done, done + weight - target
            node.cut = low + int(bucket_no + (above < below)) * width
            if min(below, above) > slack and width > 1:
                start = low + int(bucket_no) * width
                search[node.first] = [start, min(start + width, high), below, slack]
                still.append(node)
        open_nodes = still
    for node in nodes:
        half = node.shards // 2
        node.left, node.right = Node(node.first, half), Node(node.first + half, node.shards - half)


def tree(points: DataFrame, dimensions: list[str], shards: int) -> Node:
    """The k-d tree of ``points``: a column of keys for each dimension (see ``key_of``), and weight."""
    root, spread = Node(0, shards), {}
    level = [root] if shards > 1 else []
    while level:
        _split(points, root, level, dimensions, spread)
        level = [n for parent in level for n in (parent.left, parent.right) if n.shards > 1]
    return root


def number_slots(rows: DataFrame, group: str, spread: Column) -> DataFrame:
    """Add slot, from 0 on without gaps in each group; ``spread`` deals a group's rows to parts."""
    parts = rows.withColumn("part", F.pmod(spread, F.lit(PARTS)))
    counts = parts.groupBy(group, "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy("part"))
    return (parts.withColumn("inside", inside).join(offsets, [group, "part"])
            .withColumn("slot", F.col("before") + F.col("inside") - 1).drop("part", "inside", "before"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of documents.

    A row's size is its UTF-8 bytes plus 8; a null text has none.  Dimensions are length,
    source and language, taken for equal texts from their first source and language, so
    that copies fall together unless they outweigh SLACK.  Repeated rows, null ids and null
    metadata are ordinary points.  An empty table gives no rows.
    """
    text = F.col("text").cast("binary")
    rows = docs.select("doc_id", "source", "lang", F.xxhash64(text).alias("group"), F.crc32(text).alias("text_crc32"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"))
    rows = stored(rows, "shard-rows")
    groups = rows.groupBy("group").agg(F.min("source").alias("source"), F.min("lang").alias("lang"))
    named = lambda c: F.pmod(F.xxhash64(c), F.lit(65536))
    row = F.xxhash64("doc_id", F.lit(1))
    points = rows.drop("source", "lang").join(groups, "group").select(
        "doc_id", "size", "text_crc32", F.col("size").alias("weight"),
        key_of(F.log2("size") * 1024, F.col("group"), row).alias("by_length"),
        key_of(named("source"), F.col("group"), row).alias("by_source"),
        key_of(named("lang"), F.col("group"), row).alias("by_lang"))
    points = stored(points, "shard-points")
    root = tree(points, ["by_length", "by_source", "by_lang"], shards)
    placed = points.select("doc_id", "size", "text_crc32", root.place(lambda n: n.first).cast("int").alias("shard"))
    return number_slots(placed, "shard", F.xxhash64("doc_id", "text_crc32"))


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Put the whole ``documents`` table into 24 shards of near-equal bytes."""
    return shard_documents(read_table(spark, base, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

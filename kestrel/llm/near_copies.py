"""Groups of documents whose word shingles overlap by a Jaccard similarity of 0.9 or more.

An exact similarity join with multi-match prefixes.  Shingles are ordered from rare to
frequent.  Two similar sets share at least L of the first ones, for any L, if prefixes are
long enough for L.  L is 1 where a prefix meets few other documents, and grows with the
number it is estimated to meet, so that hot prefixes must agree on more before a pair is
compared.

Only groups are asked for, so links inside a group that is already connected are not
looked for.  Every posting list first links its members to one pivot, the document with the
fewest rarer shingles, which is nearest to what a group has in common.  Then pairs that a
list joins across two groups are compared, all of them.

Comparing needs the whole sets, and so the texts.  An outline of each set, about one bit a
shingle, first rules out the pairs that differ too much, and only texts of the others are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.sketch import cells, count_sketch
from kestrel.llm.store import in_batches, stored
from kestrel.llm.words import mix, row_bounds, shingles, slices, words_of
from kestrel.sources.tables import read_table

MOST_MATCHES = 8
#: From so many members on, each member of a posting list is compared with the pivot first.
BUSY_LIST = 16
#: What comparing two documents costs, in entries of posting lists read.
COMPARING = 1


def text_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each slice of rows with the sorted distinct shingles of its texts."""
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"))
        bounds = row_bounds(words, batch.num_rows)
        yield batch, [np.unique(shingles(words.hashes[a:b], size)) for a, b in zip(bounds[:-1], bounds[1:])]


def set_key(own: np.ndarray) -> int:
    """Equal sets have equal keys."""
    return int(mix(np.array([mix(own).sum(), len(own)], np.uint64)).sum().astype(np.int64))


def _prefix(own: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int, int]:
    """The rarest shingles of a set, how many of them a similar set must share, and how many are rare.

    Asking for L matches costs reading the posting lists of the prefix for L, and comparing
    with about one in L of the documents met there.  The cheapest L is taken.
    """
    n = len(own)
    met = counts[cells(own)]
    order = np.lexsort((own, met))
    least = n - -(-percent * n // 100)
    lists = np.cumsum(np.maximum(met[order[:least + MOST_MATCHES]] - usual, 0))[least:]
    matches = int(np.argmin(lists * (1 + COMPARING / np.arange(1, len(lists) + 1)))) + 1 if len(lists) else 1
    return own[order[:least + matches]], matches, int((met[order[:least + 1]] <= usual).sum())


def outline(own: np.ndarray) -> bytes:
    """Whether an even or odd number of a set's shingles falls on each bit of a bitmap about as long as the set."""
    size = 1 << max(6, (len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) % 2 == 1).tobytes()


def apart(x: bytes, y: bytes) -> int:
    """At least so many shingles are in only one of the two sets that have these outlines."""
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(np.frombuffer(bits, np.uint8).reshape(-1, size)) for bits in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def row_key() -> Column:
    """Rows with equal doc_id and text have equal keys."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, text_key, row_key, set_key, n, outline, prefix, matches, rare) of every row."""
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                        row_key().alias("row_key"), "text")
    counts = count_sketch(texts.select("text"), lambda batches: (
        np.concatenate(own) for _, own in text_sets(batches, size)))
    usual = float(np.median(counts)) * 2 + 2
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in text_sets(batches, size):
            found = [_prefix(own, shared.value, usual, percent) for own in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), batch.column("row_key"), pa.array([set_key(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([outline(s) for s in sets], pa.binary()),
                 pa.array([p.view(np.int64) for p, _, _ in found], pa.list_(pa.int64())),
                 pa.array([m for _, m, _ in found], pa.int32()), pa.array([r for _, _, r in found], pa.int32())],
                ["doc_id", "text_key", "row_key", "set_key", "n", "outline", "prefix", "matches", "rare"])

    return stored(texts.transform(in_batches, run, "doc_id long, text_key long, row_key long, set_key long, n long, outline binary, "
                                                   "prefix array<long>, matches int, rare int"), "shingle-sets")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()


def _alike(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose outlines in ``known`` (set_key, n, outline) do not rule out a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most, x, y = (batch.column(c).to_pylist() for c in ("most", "x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array([apart(*xy) <= m for m, *xy in zip(most, x, y)], pa.bool_()))

    left = known.select(F.col("set_key").alias("a"), F.col("n").alias("n"), F.col("outline").alias("x"))
    right = known.select(F.col("set_key").alias("b"), F.col("n").alias("m"), F.col("outline").alias("y"))
    most = F.floor((100 - percent) * (F.col("n") + F.col("m")) / (100 + percent))
    return pairs.join(left, "a").join(right, "b").select("a", "b", most.alias("most"), "x", "y").transform(
        in_batches, run, "a long, b long")


def _texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(text_key, text) of each distinct text whose key is in ``keys`` (text_key).

    Every task knows which cells the keys fall into and drops texts of other cells where it reads
    them, so that few texts are moved to meet their keys.
    """
    as_hashes = lambda batch: batch.column("text_key").to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(count_sketch(keys, lambda batches: map(as_hashes, batches)) > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value[cells(as_hashes(batch))]))

    near = docs.select(F.xxhash64("text").alias("text_key"), "text").transform(in_batches, run, "text_key long, text string")
    return near.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])


def _linked(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose whole sets are similar enough."""
    pairs = stored(pairs.distinct(), "pairs")
    known = stored(sets.select("set_key", "text_key", "n", "outline").join(_ends(pairs), "set_key", "left_semi")
                   .groupBy("set_key").agg(F.min("text_key").alias("text_key"), F.first("n").alias("n"),
                                           F.first("outline").alias("outline")), "outlines")
    pairs = stored(_alike(pairs, known, percent), "alike")
    keys = stored(known.join(_ends(pairs), "set_key", "left_semi").select("text_key"), "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in text_sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in found], pa.int64()),
                 pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], ["set_key", "own"])

    whole = stored(_texts(docs, keys).transform(in_batches, run, "set_key long, own array<long>"), "whole-sets")
    left = whole.select(F.col("set_key").alias("a"), F.col("own").alias("x"))
    right = whole.select(F.col("set_key").alias("b"), F.col("own").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return stored(pairs.join(left, "a").join(right, "b")
                  .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"), "linked")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, row_key, group_key) of every row of ``docs`` (doc_id, text).

    Two rows link if the Jaccard similarity of their sets of ``size``-word shingles is
    ``percent`` or more; component_id is the smallest doc_id reachable.  A text of fewer words
    is one shingle; one without words, or null, has none and links with nothing.  Equal texts
    are compared once.  Rows that repeat a doc_id are rows of their own.  A null doc_id may
    link others; its component is null only if no linked row has an id.
    """
    sets = _sets(docs, size, percent)
    distinct = sets.where("n > 0").select("set_key", "n", "matches", "rare", "prefix").dropDuplicates(["set_key"])
    tokens = distinct.select("set_key", "n", "matches", "rare", F.posexplode("prefix").alias("place", "token"))
    pivots = (tokens.groupBy("token").agg(F.min(F.struct("place", "rare", "set_key", "n")).alias("pivot"), F.count("*").alias("met"))
              .where("met > 1").select("token", "pivot", "met"))
    shared = stored(tokens.join(pivots, "token"), "shared-prefixes")

    need = lambda n, m: F.ceil((n + m) * percent / (100 + percent))
    fits = lambda n, m: (100 * F.least(n, m) >= percent * F.greatest(n, m))
    n, m = F.col("n"), F.col("pivot.n")
    star = shared.where(fits(n, m) & (F.col("set_key") != F.col("pivot.set_key")))
    # pairs of short lists that share few of the shingles that they could are left to the second step
    star = (star.groupBy(F.least("set_key", "pivot.set_key").alias("a"), F.greatest("set_key", "pivot.set_key").alias("b"))
            .agg(F.count("*").alias("common"), F.min(n - need(n, m)).alias("room"), F.max("met").alias("met"))
            .where(f"4 * common >= room OR met >= {BUSY_LIST}").select("a", "b"))
    links = _linked(docs, sets, star, size, percent)

    groups = components(links).withColumnRenamed("node", "set_key")
    side = stored(shared.drop("pivot", "met").join(groups, "set_key", "left")
                  .withColumn("component", F.coalesce("component", "set_key")), "shared-groups")
    x, y = side.alias("x"), side.alias("y")
    n, m = F.col("x.n"), F.col("y.n")
    matches = F.least("x.matches", "y.matches")
    crossing = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.set_key") < F.col("y.set_key"))
                      & (F.col("x.component") != F.col("y.component")) & fits(n, m)
                      & (F.col("x.place") < n - need(n, m) + matches) & (F.col("y.place") < m - need(n, m) + matches))
    pairs = (crossing.groupBy(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"))
             .agg(F.count("*").alias("common"), F.first(F.least(matches.cast("long"), need(n, m))).alias("needed"))
             .where("common >= needed").select("a", "b"))
    groups = components(links.union(_linked(docs, sets, pairs, size, percent))).withColumnRenamed("node", "set_key")

    members = sets.groupBy("set_key").agg(F.min("doc_id").alias("first_id")).join(groups, "set_key", "left")
    lowest = members.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("lowest"))
    classes = members.join(lowest, "component", "left").select(
        "set_key", F.coalesce("lowest", "first_id").alias("group_id"), F.coalesce("component", "set_key").alias("group_key"))
    alone = F.col("n") == 0
    return (sets.select("doc_id", "n", "set_key", "row_key").join(classes, "set_key")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("group_id")).alias("component_id"),
                    "row_key", "group_key"))


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest doc_id.

    Rows without words (null or empty texts) are in no group; of equal ones, one stays.  Of rows
    with equal ids, null ones last, any may stay.  All columns stay as they are, whatever their names.
    """
    groups = similar_groups(docs, size, percent)
    first = (groups.where("n_shingles > 0").groupBy("group_key")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")).select("first.row_key"))
    kept = first.union(groups.where("n_shingles = 0").select("row_key")).distinct()
    rows = docs.select(row_key().alias("row_key"), F.struct(*docs.columns).alias("doc"))
    return rows.join(kept, "row_key").dropDuplicates(["row_key"]).select("doc.*")


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies over the whole ``documents`` table: 3-word shingles, similarity 0.9."""
    return similar_groups(read_table(spark, base, "documents"), size=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")

"""Passages that recur in other documents, also where a few words differ.

Texts are sampled to seeds: in any SPREAD successive runs of SEED_WORDS words, the one with the
smallest hash.  Seeds that only one text holds go first.  Each other seed is linked with its first
occurrence and with the text before it, so a passage in a million documents makes two million rows
and no pairs among them.  Seeds of one passage may still lead to different texts, so whole runs of
the least length are linked in the same way: an exact passage is always found.  What two texts share is
chained in order, with a cost for gaps; a Fenwick tree finds the best chain before each run.
Chains long enough are aligned word by word, with the words around them, and split where these
do not agree.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.store import in_batches, passing_tables, stored
from kestrel.llm.words import Words, runs, slices, text_bytes, words_of
from kestrel.sources.tables import read_table

#: Short and dense enough that passages with a fifth of their words replaced keep some.
SEED_WORDS, SPREAD = 5, 4
#: Most words between two hits that make one segment.
SKIP = 16
MIN_WORDS = 50
#: Share of a passage's words that must agree.
ALIKE = 0.8
#: What a chain pays for each word that it skips, in matched words.
GAP_COST = 0.05
#: Bytes read on both sides of a chain, for the words before its first and after its last seed.
MARGIN_BYTES = 512


#: Rows of one seed that are linked in one group; more are split.
GROUP_ROWS = 100_000
#: Most seeds with over that many rows; with more, groups get larger, as all tasks hold these seeds.
BUSY_SEEDS = 100_000

_PLACES = "seed long, text_key long, word int, byte int, size int"


def _placed(batch: pa.RecordBatch, words: Words, found: np.ndarray, at: np.ndarray, n_words: int) -> pa.RecordBatch:
    """The runs of ``n_words`` words from the words ``at`` on, as _PLACES."""
    rows = words.rows[at]
    firsts = np.searchsorted(words.rows, np.arange(batch.num_rows))
    _, offsets = text_bytes(batch.column("text"))
    return pa.RecordBatch.from_arrays(
        [pa.array(found[at].view(np.int64)), batch.column("text_key").take(pa.array(rows)),
         pa.array((at - firsts[rows]).astype(np.int32)), pa.array((words.starts[at] - offsets[rows]).astype(np.int32)),
         pa.array((words.ends[at + n_words - 1] - words.starts[at]).astype(np.int32))],
        ["seed", "text_key", "word", "byte", "size"])


def sampled(words: Words, found: np.ndarray) -> np.ndarray:
    """Which runs have the smallest hash of some SPREAD successive ones of their text.

    Only the words of those runs decide, so a passage has the same seeds wherever it stands.
    """
    chosen, n = np.zeros(len(found), bool), len(found) - SPREAD + 1
    if n > 0:
        lows = np.minimum.reduce([found[k:n + k] for k in range(SPREAD)])
        within = words.rows[:n] == words.rows[SEED_WORDS + SPREAD - 2:]
        for k in range(SPREAD):
            chosen[k:n + k] |= within & (found[k:n + k] == lows)
    return chosen


def _known_shared(seeds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which seeds two of these rows hold, and one place of each such seed."""
    order = np.argsort(seeds, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(seeds[order]) != 0])
    ends = np.r_[new[1:], len(seeds)]
    many = rows[order[new]] < rows[order[ends - 1]]
    known = np.zeros(len(seeds), bool)
    known[order] = np.repeat(many, ends - new)
    return known, order[new[many]]


def _shared_seeds(texts: DataFrame) -> DataFrame:
    """The seeds that two texts or more hold, as _PLACES; equal texts may repeat theirs.

    Seeds that meet another text in their own batch are known to be shared.  They are spread
    by text, and one of them stands for the batch, so no group grows with a common phrase.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys = np.asarray(batch.column("text_key"))
            batch = batch.take(pa.array(np.sort(np.unique(keys, return_index=True)[1])))
            words = words_of(batch.column("text"))
            found, _ = runs(words, SEED_WORDS)
            at = np.flatnonzero(sampled(words, found))
            if len(at):
                known, heads = _known_shared(found[at], words.rows[at])
                group = np.where(known, 1 + (np.asarray(batch.column("text_key"))[words.rows[at]] & 255), 0)
                places = _placed(batch, words, found, np.r_[at, at[heads]], SEED_WORDS)
                yield places.append_column("spread", pa.array(np.r_[group, np.zeros(len(heads), np.int64)].astype(np.int32)))

    same = Window.partitionBy("seed", "spread")
    return (texts.transform(in_batches, run, _PLACES + ", spread int")
            .select("*", F.min("text_key").over(same).alias("low"), F.max("text_key").over(same).alias("high"))
            .where("spread > 0 OR low < high").drop("spread", "low", "high"))


def _whole_runs(texts: DataFrame, shared: DataFrame, min_words: int) -> DataFrame:
    """All runs of ``min_words`` words that may recur, as _PLACES: those with no seed of one text only.

    Seeds near the ends of a run may be chosen for words outside it, so they do not count.
    """
    inner = max(min_words - SEED_WORDS + 1 - 2 * (SPREAD - 1), 0)
    places = (shared.groupBy("text_key").agg(F.collect_set("word").alias("marked"))
              .where(F.size("marked") >= max(inner // SPREAD, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            found, whole = runs(words, min_words)
            marked, heads = batch.column("marked"), np.searchsorted(words.rows, np.arange(batch.num_rows))
            alone = sampled(words, runs(words, SEED_WORDS)[0])
            alone[np.asarray(marked.flatten()) + np.repeat(heads, np.asarray(marked.value_lengths()))] = False
            before = np.r_[0, np.cumsum(alone)]
            first = np.arange(len(found)) + SPREAD - 1
            at = np.flatnonzero(whole & (before[np.minimum(first + inner, len(alone))] == before[np.minimum(first, len(alone))]))
            if len(at):
                yield _placed(batch, words, found, at, min_words)
    return texts.join(places, "text_key").dropDuplicates(["text_key"]).transform(in_batches, run, _PLACES)


def _hits(places: DataFrame, n_words: int, previous: bool, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Each run of ``n_words`` words beside the same run in the first text that holds it.

    With ``previous``, also beside that in the text before.  Runs with over ``group_rows`` rows are
    linked within groups of texts, and all texts of these with the first of all.
    """
    group_rows = max(group_rows, places.count() // BUSY_SEEDS)
    place = F.struct("text_key", "word", "byte", "size")
    busy = (places.groupBy("seed").agg(F.count("*").alias("n"), F.min(place).alias("lowest")).where(F.col("n") > group_rows)
            .select("seed", "lowest", F.ceil(F.col("n") / group_rows).alias("groups")))
    before = (Window.partitionBy("seed", "part").orderBy("text_key")
              .rangeBetween(Window.unboundedPreceding, -1))
    sources = [F.coalesce("lowest", F.min(place).over(before))] + [F.max(place).over(before)] * previous
    linked = (places.join(F.broadcast(busy), "seed", "left").withColumn("part", F.expr("pmod(text_key, coalesce(groups, 1))"))
              .withColumn("sources", F.array_distinct(F.array_compact(F.array(*sources)))))
    return (linked.withColumn("source", F.explode("sources")).where("text_key > source.text_key").select(
        "text_key", F.col("source.text_key").alias("source_key"), "word", F.col("source.word").alias("source_word"),
        F.lit(n_words).alias("n_words"), "byte", F.expr("byte + size").alias("last_byte"), F.col("source.byte").alias("source_byte"),
        F.expr("source.byte + source.size").alias("source_last")))


def chain(a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
    """Order-keeping chains of matching segments, best first; each segment is in one at most.

    Segment k matches ``lengths[k]`` words from a[k] and b[k] on; a rises.  The best chain that
    ends before a segment has the largest score plus GAP_COST * (end in a + end in b), so a
    Fenwick tree of prefix maxima over the ends in b finds it.
    """
    order = np.argsort(a + lengths, kind="stable").tolist()
    a, b, lengths = a.tolist(), b.tolist(), lengths.tolist()
    ends_a, ends_b = [x + n for x, n in zip(a, lengths)], [x + n for x, n in zip(b, lengths)]
    ranks = sorted(set(ends_b))
    tree = [(-math.inf, -1)] * (len(ranks) + 1)
    score, before = [0.0] * len(a), [-1] * len(a)
    waiting = iter(order)
    nearest = next(waiting, None)
    for k in range(len(a)):
        while nearest is not None and ends_a[nearest] <= a[k]:
            entry = (score[nearest] + GAP_COST * (ends_a[nearest] + ends_b[nearest]), nearest)
            i = bisect_left(ranks, ends_b[nearest]) + 1
            while i < len(tree):
                tree[i] = max(tree[i], entry)
                i += i & -i
            nearest = next(waiting, None)
        best, i = (-math.inf, -1), bisect_right(ranks, b[k])
        while i:
            best = max(best, tree[i])
            i -= i & -i
        gained = best[0] - GAP_COST * (a[k] + b[k])
        score[k] = lengths[k] + max(gained, 0)
        before[k] = best[1] if gained > 0 else -1
    used, chains = [False] * len(a), []
    for k in sorted(range(len(a)), key=lambda k: -score[k]):
        path = []
        while k >= 0 and not used[k]:
            used[k] = True
            path.append(k)
            k = before[k]
        if path:
            chains.append(path[::-1])
    return chains


_CHAINS = ("text_key long, source_key long, byte int, last_byte int, source_byte int, source_last int, "
           "starts array<int>, source_starts array<int>, lengths array<int>")


def _chains(hits: DataFrame, least: int) -> DataFrame:
    """Chains over at least ``least`` words, from hits sorted by text and source."""
    names = [c.strip().split()[0] for c in _CHAINS.split(",")]
    types = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.list_(pa.int32())] * 3

    def of(t: dict[str, np.ndarray]) -> Iterator[tuple]:
        t = {c: v.astype(np.int64) for c, v in t.items()}
        shift = t["source_word"] - t["word"]
        order = np.lexsort((t["word"], shift, t["source_key"], t["text_key"]))
        t, shift = {c: v[order] for c, v in t.items()}, shift[order]
        new = np.r_[True, (np.diff(t["text_key"]) != 0) | (np.diff(t["source_key"]) != 0)]
        line = new | np.r_[True, np.diff(shift) != 0]
        base = np.cumsum(line) << 32  # keeps the furthest end so far apart for each line
        ends = np.maximum.accumulate(t["word"] + t["n_words"] + base) - base
        cut = np.flatnonzero(line | (t["word"] > np.r_[0, ends[:-1]] + SKIP))
        segments = {c: t[c][cut] for c in ("text_key", "source_key", "word", "source_word", "byte", "source_byte")}
        segments |= {c: np.maximum.reduceat(t[c], cut) for c in ("last_byte", "source_last")}
        segments["length"] = ends[np.r_[cut[1:], len(new)] - 1] - segments["word"]
        order = np.lexsort((segments["source_word"], segments["word"], np.cumsum(new)[cut]))
        t = {c: v[order] for c, v in segments.items()}
        a, b, lengths = t["word"], t["source_word"], t["length"]
        bounds = np.r_[np.flatnonzero(new[cut]), len(cut)]
        wide = np.maximum.reduceat(a + lengths, bounds[:-1]) - a[bounds[:-1]] >= least
        for low, high in zip(bounds[:-1][wide], bounds[1:][wide]):
            own = [[0]] if high - low == 1 else chain(a[low:high], b[low:high], lengths[low:high])
            for path in own:
                path = low + np.array(path)
                k, m = path[0], path[-1]
                if a[m] + lengths[m] - a[k] >= least:
                    yield (t["text_key"][k], t["source_key"][k], t["byte"][k], t["last_byte"][m], t["source_byte"][k],
                           t["source_last"][m], a[path] - a[k], b[path] - b[k], lengths[path])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            table = {} if batch is None else {c: np.asarray(batch.column(c)) for c in batch.schema.names}
            if rest:
                table = {c: np.concatenate([rest[c], table[c]]) if table else rest[c] for c in rest}
            if not table:
                continue
            cut = len(table["text_key"])
            if batch is not None:  # the last pair of texts may go on in the next batch
                last = (table["text_key"] == table["text_key"][-1]) & (table["source_key"] == table["source_key"][-1])
                cut = int(np.argmax(last))
            rest = {c: v[cut:] for c, v in table.items()}
            rows = list(of({c: v[:cut] for c, v in table.items()})) if cut else []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

    return hits.transform(in_batches, run, _CHAINS)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _peaks(same: np.ndarray, cost: int) -> list[tuple[int, int]]:
    """Maximal scoring stretches (Ruzzo and Tompa) where a word that agrees gains 1 and another loses ``cost``."""
    edges = np.flatnonzero(np.diff(np.r_[False, same, False])).tolist()
    found: list[tuple[int, int, int, int]] = []  # from, to, score before, score after
    score = last = 0
    for first, end in zip(edges[::2], edges[1::2]):
        low = score - cost * (first - last)
        score, last = low + end - first, end
        part = (first, end, low, score)
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= part[2]:
                k -= 1
            if k < 0 or found[k][3] >= part[3]:
                break
            part = (found[k][0], end, found[k][2], score)
            del found[k:]
        found.append(part)
    return [part[:2] for part in found]


def alike_parts(same: np.ndarray, least: int, cost: int = 2) -> Iterator[tuple[int, int]]:
    """Stretches of ``least`` words or more of which ALIKE agree.

    One in which fewer agree is split again at a higher cost, until all parts do.
    """
    for first, end in _peaks(same, cost):
        if end - first >= least:
            if same[first:end].sum() >= ALIKE * (end - first):
                yield first, end
            else:
                yield from ((first + a, first + b) for a, b in alike_parts(same[first:end], least, cost + 1))


def align(x: np.ndarray, y: np.ndarray, starts: np.ndarray, source_starts: np.ndarray, lengths: np.ndarray,
          least: int) -> list[tuple[int, int, int, int, int]]:
    """(from, to, source from, source to, matches) of the passages along a chain, in words of x and y.

    Between two segments the words are matched along the first one's diagonal up to some word
    and along the second one's from there on, wherever that matches most.
    """
    starts, source_starts, lengths = (np.asarray(c).tolist() for c in (starts, source_starts, lengths))
    lines: list[list[int]] = []  # from, source from, words and source words

    def go_on(n: int, m: int) -> None:
        """Add a line after the last one; on the same diagonal, both are one."""
        a, b, size, source_size = lines[-1]
        if size == source_size and n == m:
            lines[-1][2:] = size + n, size + n
        else:
            lines.append([a + size, b + source_size, n, m])

    n = min(starts[0], source_starts[0])
    lines.append([starts[0] - n, source_starts[0] - n, n, n])
    for k, (a, b, size) in enumerate(zip(starts, source_starts, lengths)):
        go_on(size, size)
        p, q = a + size, b + size
        if k + 1 == len(starts):
            n = min(len(x) - p, len(y) - q)
            go_on(n, n)
            continue
        to, source_to = starts[k + 1], source_starts[k + 1]
        n = min(to - p, source_to - q)
        if to - p == source_to - q:
            go_on(n, n)
            continue
        ahead = np.r_[0, np.cumsum(x[p:p + n] == y[q:q + n])]
        back = np.r_[0, np.cumsum((x[to - n:to] == y[source_to - n:source_to])[::-1])]
        turn = int((ahead + back[::-1]).argmax())
        go_on(turn, turn)
        go_on(to - p - n, source_to - q - n)
        go_on(n - turn, n - turn)
    same = np.concatenate([x[a:a + n] == y[b:b + m] if n == m else np.zeros(max(n, m), bool) for a, b, n, m in lines])
    heads = [0, *accumulate(max(n, m) for _, _, n, m in lines)]

    def places(at: int) -> tuple[int, int]:
        k = bisect_right(heads, at) - 1
        a, b, n, m = lines[k]
        return a + min(at - heads[k], n), b + min(at - heads[k], m)

    found = []
    for first, end in alike_parts(same, least):
        (a, b), (last, source_last) = places(first), places(end - 1)
        if last + 1 - a >= least:
            found.append((a, last + 1, b, source_last + 1, int(same[first:end].sum())))
    return found


def _whole(words: Words, first: int, end: int, low: int, high: int) -> slice:
    """Words ``first`` to ``end`` less those that touch a cut at byte ``low`` or ``high``: they may be parts."""
    return slice(first + int(words.starts[first] == low), end - int(words.ends[end - 1] == high))


def _aligned(pairs: DataFrame, min_words: int) -> DataFrame:
    """Chains with the bytes around them on both sides become passages in bytes of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in slices([whole], "x")):
            x, y = words_of(batch.column("x")), words_of(batch.column("y"))
            heads = [np.searchsorted(w.rows, np.arange(batch.num_rows + 1)) for w in (x, y)]
            offsets = [text_bytes(batch.column(c))[1] for c in ("x", "y")]
            rows = []
            for k, r in enumerate(batch.drop_columns(["x", "y"]).to_pylist()):
                sides = []
                for w, head, offset, at, last, low, relative in (
                        (x, heads[0], offsets[0], "byte", "last_byte", "x_from", "starts"),
                        (y, heads[1], offsets[1], "source_byte", "source_last", "y_from", "source_starts")):
                    own = _whole(w, head[k], head[k + 1], offset[k] if r[low] else -1,
                                 offset[k] + r[last] - r[low] + MARGIN_BYTES)
                    begins, ends = w.starts[own] - offset[k] + r[low], w.ends[own] - offset[k] + r[low]
                    sides.append((w.hashes[own], begins, ends, np.searchsorted(begins, r[at]) + np.array(r[relative])))
                for a, b, c, d, matches in align(sides[0][0], sides[1][0], sides[0][3], sides[1][3], np.array(r["lengths"]), min_words):
                    rows.append((r["text_key"], r["source_key"], int(sides[0][1][a]), int(sides[0][2][b - 1]),
                                 int(sides[1][1][c]), int(sides[1][2][d - 1]), b - a, matches))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    names = ["text_key", "source_key", "from_byte", "to_byte", "source_from", "source_to", "n_words", "n_matched"]
    return pairs.transform(in_batches, run, ", ".join(f"{n} long" for n in names))


def _with_cover(chains: DataFrame, ranges: DataFrame) -> DataFrame:
    """``chains`` with covered: whether another of ``ranges`` (text_key, byte, last_byte) holds all its bytes.

    Of equal chains in ``ranges`` itself, one is not covered.
    """
    own = chains is ranges
    rows = chains.withColumn("covers", F.lit(own))
    if not own:
        rows = rows.unionByName(ranges.withColumn("covers", F.lit(True)), allowMissingColumns=True)
    before = (Window.partitionBy("text_key").orderBy("byte", F.desc("last_byte"), F.asc_nulls_first("source_key"), "source_byte")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.max(F.when(F.col("covers"), F.col("last_byte"))).over(before)
    return (rows.withColumn("covered", F.coalesce(reached >= F.col("last_byte"), F.lit(False)))
            .where("source_key IS NOT NULL").drop("covers"))


def _with_texts(chains: DataFrame, bodies: DataFrame) -> DataFrame:
    """Chains with the bytes of both texts (text_key, body) there and MARGIN_BYTES around."""
    def around(low, high):
        start = F.greatest(F.lit(0), F.col(low) - MARGIN_BYTES)
        return start, F.substring("body", start + 1, F.col(high) - start + MARGIN_BYTES)
    for key, low, high, side in (("text_key", "byte", "last_byte", "x"), ("source_key", "source_byte", "source_last", "y")):
        start, part = around(low, high)
        chains = chains.join(bodies.withColumnRenamed("text_key", key), key).select(
            *chains.columns, start.alias(f"{side}_from"), part.alias(side))
    return chains


def recurring(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` (text) that a text with a smaller key holds too, by text_key and source_key.

    text_key is ``xxhash64(text)``.  from_byte and to_byte bound the passage in UTF-8 bytes,
    source_from and source_to the one in the source.  Null, empty and short texts have none.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    with passing_tables() as passing:
        shared = passing(_shared_seeds(texts), "shared-seeds")
        whole = passing(_whole_runs(texts, shared, min_words), "whole-runs")
        hits = _hits(shared, SEED_WORDS, previous=True).union(_hits(whole, min_words, previous=False))
        hits = hits.repartition("text_key", "source_key").sortWithinPartitions("text_key", "source_key")
        chains = passing(_chains(hits, max(min_words // 5, 1)), "chains")

        wanted = chains.select("text_key").union(chains.select("source_key")).distinct()
        bodies = passing(texts.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])
                         .select("text_key", F.col("text").cast("binary").alias("body")), "passage-texts")

        chains = passing(_with_cover(chains, chains), "covered-chains")
        found = passing(_aligned(_with_texts(chains.where("NOT covered"), bodies), min_words), "longest-passages")
        ranges = found.select("text_key", F.col("from_byte").alias("byte"), F.col("to_byte").alias("last_byte"))
        rest = _with_cover(chains.where("covered").drop("covered"), ranges).where("NOT covered")
        return stored(found.union(_aligned(_with_texts(rest, bodies), min_words)).distinct(), "passages")


def _copies(docs: DataFrame, min_words: int) -> DataFrame:
    """(text_key, first_id, copies) of texts of at least ``min_words`` words."""
    long_text = F.col("text").rlike(rf"^\s*(\S+\s+){{{min_words - 1}}}\S")
    return (docs.select(F.xxhash64("text").alias("text_key"), "doc_id", long_text.alias("long"))
            .where("long").groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of ``min_words`` words or more in ``docs`` (doc_id, text) that recurs elsewhere.

    doc_id and source_id are the documents, from_byte, to_byte, source_from and source_to the
    places in UTF-8 bytes, n_words and n_matched its length and agreeing words.  The rows of a
    text that occurs several times refer, whole, to the one with the smallest doc_id.
    """
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length("text").cast("long").alias("size"))
    texts = stored(_copies(docs, min_words), "texts")
    names = texts.select("text_key", "first_id")
    near = (recurring(docs, min_words).join(names, "text_key")
            .join(names.toDF("source_key", "source_id"), "source_key")
            .select(F.col("first_id").alias("doc_id"), "source_id", "from_byte", "to_byte", "source_from", "source_to",
                    "n_words", "n_matched"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    whole = (keys.join(texts.where("copies > 1"), "text_key").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
             .select("doc_id", F.col("first_id").alias("source_id"), zero.alias("from_byte"), F.col("size").alias("to_byte"),
                     zero.alias("source_from"), F.col("size").alias("source_to"), none.alias("n_words"), none.alias("n_matched")))
    return near.union(whole)


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each recurring passage cut from all texts but the first that holds it.

    Texts that occur several times keep their first row.  A document whose whole text is cut
    goes; all others stay, with all their columns, whatever their names.  Null, empty and short
    texts stay as they are.
    """
    spans = recurring(docs, min_words).groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("from_byte", "to_byte"))).alias("spans"))
    texts = _copies(docs, min_words).where("copies > 1").select(F.col("text_key").alias("copied"), "first_id")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("key"), F.col("doc_id").alias("id"),
                       F.col("text").alias("whole"))
    joined = rows.join(spans, F.col("key") == F.col("text_key"), "left").join(texts, F.col("key") == F.col("copied"), "left")
    joined = joined.where(F.col("copied").isNull() | F.col("id").eqNullSafe(F.col("first_id")))
    body = F.col("whole").cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))
    cut = F.aggregate("spans", start, lambda s, p: F.struct(
        F.greatest(s["at"], p["to_byte"]).alias("at"),
        F.concat(s["kept"], F.substring(body, (s["at"] + 1).cast("int"),
                                        F.greatest(F.lit(0).cast("long"), p["from_byte"] - s["at"]).cast("int"))).alias("kept")),
        lambda s: F.concat(s["kept"], F.substring(body, (s["at"] + 1).cast("int"), F.octet_length(body))))
    text = F.when(F.col("spans").isNull(), F.col("whole")).otherwise(cut.cast("string"))
    return (joined.withColumn("whole", text).where(F.col("spans").isNull() | (F.trim("whole") != ""))
            .select(F.col("doc").withField("text", F.col("whole")).alias("doc")).select("doc.*"))


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Recurring passages of the whole ``documents`` table."""
    return repeated_passages(read_table(spark, base, "documents"))

"""Align the tokens that two tokenizers give the same text.

Byte offsets where tokens of both tokenizers end cut a text into groups: the smallest stretches
that both tokenize independently.  A text is also cut before single spaces that start a word,
where both always end a token.  So groups are found once per distinct word of a slice and put together.

Very long texts are cut into byte ranges anywhere and handled by many tasks.  A range is a
:class:`Fragment`: an open head, closed text and an open tail.  Joining neighbouring fragments
closes what lies between them, in any grouping, so a tree of joins finishes a text in few rounds.

How often two tokens overlap is counted over all texts.  Texts are kept in slices of a few
megabytes.  Where the pairs are too many to send to every task, a slice gets those of its own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kestrel.llm.store import LARGE_ROWS, in_batches, stored
from kestrel.llm.word_tokens import gather
from kestrel.llm.words import encode_ranges, slices, text_bytes
from kestrel.sources.tables import read_table

#: Longer texts are cut into ranges of so many bytes, and so many neighbours are joined at once.
RANGE_BYTES, JOINED = 1 << 16, 16
#: Most token pairs whose counts are sent to every task: 24 MB.
SENT_PAIRS = 1_000_000
#: Texts of about so many bytes are aligned at once.
SLICE_BYTES = 2 << 20
#: Words that the first tokenizer takes at once.
JOINED_WORDS = 256

#: Bytes that can follow a space only if a word starts there: visible ASCII, and first bytes of
#: longer characters except those that white space has too.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[0x21:0x7F] = _STARTS_WORD[0xC3:0xF5] = True
_STARTS_WORD[[0xE1, 0xE2, 0xE3]] = False

STATS = ["n_a", "n_b", "n_groups", "n_links"]
SLICE_SCHEMA = ("slice string, text_key long, doc_ids array<long>, start long, changed boolean, pairs array<long>, "
                "links array<long>, sizes binary, codes binary, a binary, a_counts binary, b binary, b_counts binary")
PART_SCHEMA = ("text_key long, doc_id long, start long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
               "count_sum long, groups string")


def cuts(data: np.ndarray) -> np.ndarray:
    """Offsets of single spaces that start a word, the first byte left out."""
    return 1 + np.flatnonzero((data[1:-1] == 0x20) & (data[:-2] != 0x20) & _STARTS_WORD[data[2:]])


class Fragment(NamedTuple):
    """A byte range whose ends are open.  Without a cut inside, all of it is the head."""

    head: bytes
    tail: bytes | None
    tail_start: int

    def join(self, start: int, other: Fragment, other_start: int) -> tuple[Fragment, tuple[int, bytes] | None]:
        """This fragment (from ``start``) and the next one as one, and the text closed between them."""
        if self.tail is None:
            return Fragment(self.head + other.head, other.tail, other.tail_start), None
        if other.tail is None:
            return Fragment(self.head, self.tail + other.head, self.tail_start), None
        return Fragment(self.head, other.tail, other.tail_start), (self.tail_start, self.tail + other.head)


def fragment(data: bytes, start: int) -> tuple[Fragment, tuple[int, bytes] | None]:
    """The bytes from ``start`` on as a fragment, and the closed text inside."""
    at = cuts(np.frombuffer(data, np.uint8))
    if not len(at):
        return Fragment(data, None, start), None
    first, last = int(at[0]), int(at[-1])
    closed = (start + first, data[first:last]) if last > first else None
    return Fragment(data[:first], data[last:], start + last), closed


class Groups(NamedTuple):
    """Token groups of adjoining words: figures per word, overlapping token pairs and the groups as text."""

    stats: np.ndarray
    links: np.ndarray
    text: np.ndarray
    text_sizes: np.ndarray


class Pool:
    """Byte strings by number, laid end to end."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def bytes_of(self, numbers: np.ndarray) -> np.ndarray:
        return gather(self.data, self.starts[numbers], self.sizes[numbers])


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of adjoining runs of ``values``; a run may be empty."""
    ends = np.cumsum(sizes)
    totals = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return totals[ends] - totals[ends - sizes]


class Aligner:
    """Tokenizes words with both tokenizers and finds their common groups.

    ``byte_level`` is a byte-level vocabulary, ``pieces`` a SentencePiece model that marks spaces
    only at the start of a piece.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        of = _byte_of_character()
        known = {i: t for t, i in self.a.get_vocab(with_added_tokens=True).items()}
        # an added token's name is no byte-level text, and ordinary text never yields it
        self.a_bytes = Pool([bytes(of.get(c, 0) for c in known.get(i, "")) for i in range(max(known) + 1)])
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = Pool([bytes([int(t[1:-1], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode()
                             for i, t in enumerate(names)])
        self.width = max(len(self.a_bytes.sizes), len(names))
        self.decimals = Pool([b"%d%b" % (i, mark) for mark in (b",", b"|", b";") for i in range(self.width)])

    def tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the first tokenizer and the number per word, then those of the second."""
        sizes = np.array([len(w) for w in words], np.int64)
        joined = [[b"".join(words[k:k + JOINED_WORDS]).decode()] for k in range(0, len(words), JOINED_WORDS)]
        a = np.concatenate([np.array(self.a.encode_batch_fast(t, add_special_tokens=False)[0].ids, np.int64) for t in joined])
        # it never changes bytes, and every word ends a token
        ends = np.searchsorted(np.cumsum(self.a_bytes.sizes[a]), np.cumsum(sizes)) + 1
        pieces = self.b.encode([w[1:].decode() for w in words], num_threads=1)  # it puts a space in front itself
        counts = np.array([len(x) for x in pieces], np.int64)
        return a, np.diff(ends, prepend=0), np.fromiter(chain.from_iterable(pieces), np.int64, counts.sum()), counts

    def sound_tokens(self, words: list[bytes]) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Which words keep their bytes in both tokenizers, and :meth:`tokens` without those of the others."""
        a, a_counts, b, b_counts = self.tokens(words)
        sizes = np.array([len(w) for w in words], np.int64)
        sound = sums(self.b_bytes.sizes[b], b_counts) == sizes
        same = np.frombuffer(b"".join(words), np.uint8)[np.repeat(sound, sizes)] == self.b_bytes.bytes_of(b[np.repeat(sound, b_counts)])
        sound[sound] = sums(~same, sizes[sound]) == 0
        a, b = a[np.repeat(sound, a_counts)], b[np.repeat(sound, b_counts)]
        return sound, (a, np.where(sound, a_counts, 0), b, np.where(sound, b_counts, 0))

    def align(self, a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray) -> Groups:
        """Groups of two token lists over the same bytes."""
        a_ends, b_ends = np.cumsum(self.a_bytes.sizes[a]), np.cumsum(self.b_bytes.sizes[b])
        first = np.searchsorted(b_ends, a_ends - self.a_bytes.sizes[a], side="right")
        last = np.searchsorted(b_ends, a_ends)
        overlaps = last - first + 1
        closes_a = b_ends[last] == a_ends
        closes_b = np.zeros(len(b), bool)
        closes_b[last[closes_a]] = True

        # a group's first tokens are followed by its second ones
        a_group, b_group = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        written = np.r_[a + self.width * closes_a, b + 2 * self.width * closes_b][order]
        words = np.repeat(np.arange(len(a_counts)), a_counts), np.repeat(np.arange(len(b_counts)), b_counts)
        lengths = np.bincount(np.concatenate(words)[order], self.decimals.sizes[written], len(a_counts)).astype(np.int64)
        return Groups(np.stack([a_counts, b_counts, sums(closes_a, a_counts), sums(overlaps, a_counts)], axis=1),
                      np.repeat(a << 32, overlaps) + gather(b, first, overlaps),
                      self.decimals.bytes_of(written), lengths)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then the next ones; small numbers compress well so."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _slice_row(aligner: Aligner, batch: pa.RecordBatch) -> dict:
    """One row that holds all texts of a batch.  Texts that a tokenizer changes have no words."""
    data, offsets = text_bytes(batch.column("text"))
    inner = np.union1d(cuts(data), offsets[:-1])
    codes, distinct = encode_ranges(data, np.r_[inner, len(data)])
    sizes = np.diff(np.searchsorted(inner, offsets))
    kept, tokens = aligner.sound_tokens(distinct.to_pylist())
    sound = sums(~kept[codes], sizes) == 0
    codes, sizes = codes[np.repeat(sound, sizes)], np.where(sound, sizes, 0)

    found = aligner.align(*tokens)
    pairs, at = np.unique(found.links, return_inverse=True)
    used = np.repeat(np.bincount(codes, minlength=len(kept)), found.stats[:, 3])
    first = batch.slice(0, 1).to_pylist()[0]
    return {"slice": os.urandom(16).hex(), "text_key": first["text_key"], "doc_ids": batch.column("doc_id").to_pylist(),
            "start": first["start"], "changed": not sound.all(), "pairs": pairs,
            "links": np.bincount(at, used, len(pairs)).astype(np.int64), "sizes": _planes(sizes), "codes": _planes(codes),
            } | dict(zip(("a", "a_counts", "b", "b_counts"), map(_planes, tokens)))


def _schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(ddl))


def _slices_of(texts: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Texts (text_key, doc_id, start, text: binary) as slices.  A part of a long text, which has a
    text_key, is a slice of its own."""
    schema = _schema(texts.sparkSession, SLICE_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in slices(batches, "text", SLICE_BYTES):
            whole = pc.is_null(batch.column("text_key"))
            parts = batch.filter(pc.invert(whole))
            for part in (batch.filter(whole), *(parts.slice(k, 1) for k in range(parts.num_rows))):
                if part.num_rows:
                    yield pa.RecordBatch.from_pylist([_slice_row(aligner, part)], schema)
    return texts.transform(in_batches, run, SLICE_SCHEMA)


def _long_parts(texts: DataFrame, range_bytes: int) -> DataFrame:
    """Long texts (text_key, doc_id, text) as parts (text_key, doc_id, start, text) cut between words."""
    size = F.lit(range_bytes)
    ranges = F.transform(F.sequence(F.lit(0), ((F.length("text") - 1) / size).cast("int")),
                         lambda k: F.substring(F.col("text"), k * size + 1, size))
    ranges = texts.select("text_key", "doc_id", F.posexplode(ranges).alias("k", "data"))
    schema = "text_key long, doc_id long, k int, start long, head binary, tail binary, tail_start long, closed boolean"

    def row(key, doc, k, start, piece: Fragment) -> dict:
        return {"text_key": key, "doc_id": doc, "k": k, "start": start, "closed": False} | piece._asdict()

    def done(key, doc, start, data) -> dict:
        return {"text_key": key, "doc_id": doc, "k": None, "start": start, "head": data, "tail": None,
                "tail_start": None, "closed": True}

    def opened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for r in frame.itertuples():
                doc = None if pd.isna(r.doc_id) else int(r.doc_id)
                piece, closed = fragment(bytes(r.data), r.k * range_bytes)
                out.append(row(r.text_key, doc, r.k, r.k * range_bytes, piece))
                out += [done(r.text_key, doc, *closed)] if closed else []
            yield pd.DataFrame(out).astype({"doc_id": "Int64", "k": "Int32", "tail_start": "Int64"}) if out else pd.DataFrame()

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        frame, out, piece = frame.sort_values("k"), [], None
        for r in frame.itertuples():
            doc = None if pd.isna(r.doc_id) else int(r.doc_id)
            own = Fragment(bytes(r.head), None if r.tail is None else bytes(r.tail), int(r.tail_start))
            if piece is None:
                key, start, k, piece = r.text_key, r.start, r.k // JOINED, own
                continue
            piece, closed = piece.join(start, own, r.start)
            out += [done(key, doc, *closed)] if closed else []
        out.append(row(key, doc, k, start, piece))
        return pd.DataFrame(out).astype({"doc_id": "Int64", "k": "Int32", "tail_start": "Int64"})

    spread = ranges.repartition("text_key", "k")
    level = stored(spread.mapInPandas(opened, schema), "fragments")
    closed = level.where("closed")
    most = level.agg(F.max("k")).first()[0]
    while most:
        level = stored(level.where("not closed").groupBy("text_key", F.floor(F.col("k") / JOINED))
                       .applyInPandas(joined, schema), "fragments")
        closed = closed.unionByName(level.where("closed"))
        most //= JOINED
    ends = level.where("not closed")
    columns = ["text_key", "doc_id", "start"]
    return (closed.select(*columns, F.col("head").alias("text")).unionByName(ends.select(*columns, F.col("head").alias("text")))
            .unionByName(ends.where("tail is not null").select("text_key", "doc_id", F.col("tail_start").alias("start"),
                                                               F.col("tail").alias("text"))))


def _with_counts(slices_: DataFrame, aligner: Callable[[], Aligner], sent_pairs: int) -> DataFrame:
    """Parts (PART_SCHEMA) of the texts in all slices, with the corpus-wide counts of their links.

    Up to ``sent_pairs`` different pairs are sent to every task.  Beyond, each slice is joined with
    the counts of its own pairs.
    """
    spark, schema = slices_.sparkSession, _schema(slices_.sparkSession, PART_SCHEMA)
    pairs = slices_.select("slice", F.posexplode(F.arrays_zip("pairs", "links")).alias("at", "p")).select(
        "slice", "at", F.col("p.pairs").alias("pair"), F.col("p.links").alias("n"))
    partner = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("total")).select("*", partner), "pair-totals")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    counts = stored(totals.join(highest, "b").select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best")), "pair-counts")

    if counts.count() <= sent_pairs:
        sent = spark.sparkContext.broadcast(counts.orderBy("pair").toPandas().to_numpy(np.int64))

        def answers(row: pa.RecordBatch) -> np.ndarray:
            return sent.value[np.searchsorted(sent.value[:, 0], row.column("pairs").flatten().to_numpy()), 1:]

        asked = slices_
    else:
        found = pairs.join(counts, "pair").groupBy("slice").agg(
            F.array_sort(F.collect_list(F.struct("at", "total", "best"))).alias("found"))
        asked = slices_.join(found, "slice", "left").select(
            *slices_.columns, F.col("found.total").alias("totals"), F.col("found.best").alias("bests"))

        def answers(row: pa.RecordBatch) -> np.ndarray:
            return np.stack([row.column(c).flatten().to_numpy() for c in ("totals", "bests")], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1) for k in range(batch.num_rows)):
                yield from _parts(row, aligner(), answers(row), schema)

    # a column that is always or never null lets a reader of one half skip the other
    whole = asked.where("text_key is null").transform(in_batches, run, PART_SCHEMA).withColumn("text_key", F.lit(None).cast("long"))
    parts = asked.where("text_key is not null").transform(in_batches, run, PART_SCHEMA)
    return whole.unionByName(parts.withColumn("text_key", F.coalesce("text_key", F.lit(0))))


def _parts(row: pa.RecordBatch, aligner: Aligner, answers: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The texts of one slice, about a megabyte of words at a time."""
    sizes, codes, *tokens = (_numbers(row.column(c)[0].as_py()) for c in ("sizes", "codes", "a", "a_counts", "b", "b_counts"))
    found = aligner.align(*tokens)
    counted = sums(answers[np.unique(found.links, return_inverse=True)[1]], found.stats[:, 3])
    stats = sums(np.concatenate([found.stats, counted[:, ::-1]], axis=1)[codes], sizes)
    offsets = np.r_[0, np.cumsum(found.text_sizes)]
    words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(found.text)])
    ends, doc_ids = np.r_[0, np.cumsum(sizes)], row.column("doc_ids").flatten()
    low = 0
    while low < len(sizes):
        high = max(int(np.searchsorted(ends, ends[low] + 150_000, side="right")) - 1, low + 1)
        joined = pa.LargeListArray.from_arrays(ends[low:high + 1] - ends[low], words.take(pa.array(codes[ends[low]:ends[high]])))
        groups = pc.ascii_rtrim(pc.binary_join(joined.cast(pa.list_(pa.string())), ""), ";")
        columns = [pa.repeat(row.column(c)[0], high - low) for c in ("text_key", "start")]
        yield pa.RecordBatch.from_arrays(
            [columns[0], doc_ids.slice(low, high - low), columns[1],
             *(pa.array(np.ascontiguousarray(c)) for c in stats[low:high].T), groups], schema=schema)
        low = high


def align_texts(docs: DataFrame, byte_level: str, pieces: str, range_bytes: int = RANGE_BYTES,
                sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Token groups of both tokenizers for each text of ``docs`` (doc_id, text).

    Returns PART_SCHEMA rows.  A text of up to ``range_bytes`` is one row with a null text_key.  A
    longer one has several, which share a text_key and follow each other by ``start``.
    ``n_links`` counts the overlapping token pairs, ``count_sum`` adds up how often each of them
    overlaps in all texts, and ``n_best`` counts those whose count is the highest of their second
    token.  Texts are read with a space in front.  Null and empty texts, and those whose bytes a
    tokenizer changes, have no tokens: zeros and no groups.  Repeated rows count as often as they
    occur; other columns are ignored.
    """
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text").cast("binary"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.monotonically_increasing_id().alias("text_key"))
    long = F.length("text") > range_bytes
    whole = texts.where(~long).select(F.lit(None).cast("long").alias("text_key"), "doc_id",
                                      F.lit(None).cast("long").alias("start"), "text")
    parts = _long_parts(texts.where(long), range_bytes)
    found = stored(_slices_of(whole.unionByName(parts), byte_level, pieces), "token-slices", LARGE_ROWS)

    # one changed part takes the tokens of its whole text
    changed = stored(found.where(F.col("text_key").isNotNull() & F.col("changed"))
                     .select("text_key", F.get("doc_ids", F.lit(0)).alias("doc_id")).distinct(), "changed-texts")
    sound = found.join(changed, "text_key", "left_anti")
    none = texts.where("text is null").select("doc_id").unionByName(changed.select("doc_id"))
    zeros = none.select(F.lit(None).cast("long").alias("text_key"), "doc_id", F.lit(None).cast("long").alias("start"),
                        *[F.lit(0).cast("long").alias(c) for c in (*STATS, "n_best", "count_sum")], F.lit("").alias("groups"))
    return _with_counts(sound, partial(_aligner, byte_level, pieces), sent_pairs).unionByName(zeros)


def alignment_digest(parts: DataFrame) -> DataFrame:
    """One row per text, with a SHA-256 of its groups (empty without tokens) in place of them."""
    sums = [*STATS, "n_best", "count_sum"]
    whole = parts.where("text_key is null").select(
        "doc_id", *sums, F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in sums) + ", groups_sha256 string"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        for frame in frames:
            out = []
            for r in frame.itertuples():
                if r.text_key != key:
                    out += [(doc, *total, digest.hexdigest())] if key is not None else []
                    key, doc, total, digest = r.text_key, r.doc_id, np.zeros(len(sums), np.int64), hashlib.sha256()
                else:
                    digest.update(b";")
                digest.update(r.groups.encode())
                total += [getattr(r, c) for c in sums]
            yield pd.DataFrame(out, columns=["doc_id", *sums, "groups_sha256"])
        if key is not None:
            yield pd.DataFrame([(doc, *total, digest.hexdigest())], columns=["doc_id", *sums, "groups_sha256"])

    ordered = parts.where("text_key is not null").repartition("text_key").sortWithinPartitions("text_key", "start")
    return whole.unionByName(ordered.mapInPandas(run, schema))


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Alignment figures of the whole ``documents`` table for the two vocabularies in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_digest(align_texts(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                        os.path.join(folder, "piece_bpe_32k.model")))

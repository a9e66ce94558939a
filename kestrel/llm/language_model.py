"""An interpolated modified Kneser-Ney n-gram model, counted and looked up in Spark.

    p(w | h) = max(c(hw) - D(c(hw)), 0) / c(h) + g(h) * p(w | h less its first word)
    p(w)     = max(n(w) - E(n(w)), 0) / n + u / (V + 1)

c counts n-grams of the highest order, and below it the different words before an n-gram, as
n(w) does for words.  D and E are the three discounts of each order from its counts of counts.
g and u are the discounted mass.

Words are found by 64-bit hashes and numbered; n-grams are exact.  An n-gram belongs to the bucket of
the word before its last one, which holds all that its probability needs but p(w).  The n-grams to
score are sent to their buckets, so a task reads a few buckets and never the whole model.  Words before
very many others have several buckets, by the word before them, and one table of the words that follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.hash_arrays import HashArrays, packed, read_file, unpacked, write_bucket, write_file
from kestrel.llm.store import in_batches, stored
from kestrel.llm.words import mix, slices, words_of
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

END = int(mix(np.array([202], np.uint64))[0])
#: Numbers of words that training did not see, and of the start of a text; others follow.
UNSEEN, START, FIRST = 0, 1, 2
#: Words are dealt to 2 ** WORD_BITS files.
WORD_BITS = 6
#: Training tokens per bucket of n-grams; a word with a quarter of that has its own buckets.
BUCKET_TOKENS = 1 << 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end after each text, and each text's first index."""
    words = words_of(texts)
    counts = np.bincount(words.rows, minlength=len(texts)) + 1
    tokens = np.full(counts.sum(), END, np.uint64)
    tokens[np.arange(len(words.rows)) + words.rows] = words.hashes
    return tokens, np.cumsum(counts) - counts


def grams_of(numbers: np.ndarray, heads: np.ndarray, order: int) -> list[np.ndarray]:
    """The ``order`` - 1 words before each word, nearest first, and itself; starts come before a text."""
    inside = np.arange(len(numbers)) - np.repeat(heads, np.diff(heads, append=len(numbers)))
    return [*(np.where(inside < k, np.uint32(START), np.roll(numbers, k)) for k in range(1, order)), numbers]


def gram_keys(words: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each n-gram; a single word is its own."""
    keys = words[0]
    for word in words[1:]:
        keys = mix(keys * _SPREAD + word)
    return keys


def _pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << _HALF | low


def _changes(ordered: np.ndarray) -> np.ndarray:
    return np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]


def in_order(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their columns, and which rows in that order differ from the one before."""
    keys = columns[0].astype(np.uint64)
    order = np.argsort(keys)
    for column in columns[1:]:
        places = np.empty(len(keys), np.uint64)
        places[order] = np.cumsum(_changes(keys[order]))
        keys = _pairs(places, column)
        order = np.argsort(keys)
    return order, _changes(keys[order])


def _summed(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows in order, and the sum of ``n`` for each."""
    order, new = in_order(columns)
    first = np.flatnonzero(new)
    return [c[order[first]] for c in columns], np.add.reduceat(n[order].astype(np.int64), first) if len(first) else n


def discounts(counts: list[int]) -> list[float]:
    """The discounts of counts 1, 2 and 3 or more, from how many n-grams occur 1 to 4 times.

    Where a count of counts is 0, as in tiny corpora, they are 0.5, 1 and 1.5.
    """
    if not all(counts):
        return [0.5, 1.0, 1.5]
    y = counts[0] / (counts[0] + 2 * counts[1])
    found = [k + 1 - (k + 2) * y * counts[k + 1] / counts[k] for k in range(3)]
    return [min(max(d, 0.0), k + 1.0) for k, d in enumerate(found)]


def _counts_of_counts(n: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(n, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _discounted(n: np.ndarray, d: list[float]) -> np.ndarray:
    return np.array([0.0, *d])[np.minimum(n, 3).astype(np.int64)]


class Grams:
    """The n-grams of one bucket, from bigrams up.

    ``contexts[k]`` holds the sorted contexts of k + 1 words, each as the place of the context without
    its first word and that word.  ``keys[k]`` holds each context's place and the word after it, and
    ``counts[k]`` how often that occurs, or after how many different words.
    """

    def __init__(self, columns: list[np.ndarray], n: np.ndarray, followers: np.ndarray | None = None):
        self.contexts, at = [], np.zeros(len(n), np.uint64)
        for column in columns[:-1]:
            keys = _pairs(at, column)
            new = _changes(keys)
            self.contexts.append(keys[new])
            at = np.cumsum(new).astype(np.uint64) - np.uint64(1)
        self.keys, self.counts = [_pairs(at, columns[-1])], [n]
        for contexts in self.contexts[:0:-1]:
            keys, n = np.unique((contexts[self.keys[0] >> _HALF] >> _HALF) << _HALF | self.keys[0] & _LOW, return_counts=True)
            self.keys.insert(0, keys)
            self.counts.insert(0, n)
        if followers is not None:  # the bucket has a part of its only word's
            self.keys[0], self.counts[0] = followers[0].astype(np.uint64), followers[1]

    def weigh(self, discounts: list[list[float]]) -> Grams:
        """Work out each n-gram's own share of its context, and what the context leaves to shorter ones."""
        self.own, self.left = [], []
        for contexts, keys, n, d in zip(self.contexts, self.keys, self.counts, discounts):
            at, off = (keys >> _HALF).astype(np.int64), _discounted(n, d)
            total = np.bincount(at, n, len(contexts))
            self.own.append(np.maximum(n - off, 0) / total[at])
            self.left.append(np.bincount(at, off, len(contexts)) / total)
        return self

    def probabilities(self, columns: list[np.ndarray], p: np.ndarray) -> np.ndarray:
        """p(w | h) of n-grams, from ``p`` of their last words."""
        p, rows, at = p.copy(), np.arange(len(p)), np.zeros(len(p), np.uint64)
        for column, contexts, keys, own, left in zip(columns, self.contexts, self.keys, self.own, self.left):
            at, hit = _places(contexts, _pairs(at, column[rows]))
            rows, at = rows[hit], at[hit].astype(np.uint64)
            place, hit = _places(keys, _pairs(at, columns[-1][rows]))
            p[rows] = np.where(hit, own[place], 0) + left[at] * p[rows]
        return p


def _places(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


@dataclass
class Model:
    """words: hash to (count, number).  Files hold buckets of n-grams, the followers of words with
    several buckets, and by how many different words each word is preceded."""

    order: int
    words: HashArrays
    n_tokens: int
    n_words: int
    #: Numbers of words with their own buckets, the first of these, and how many there are.
    frequent: np.ndarray
    first: np.ndarray
    parts: np.ndarray
    plain: int
    grams: dict[int, str] = field(default_factory=dict)
    followers: dict[int, str] = field(default_factory=dict)
    preceded: dict[int, str] = field(default_factory=dict)
    discounts: list[list[float]] = field(default_factory=list)
    word_discounts: list[float] = field(default_factory=list)
    n_preceded: int = 1
    unseen: float = 1.0

    def numbered(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and number of each word."""
        return self.words.find(tokens).T

    def buckets(self, columns: list[np.ndarray]) -> np.ndarray:
        """The bucket of each n-gram."""
        out = (mix(columns[0].astype(np.uint64)) % np.uint64(self.plain)).astype(np.int64)
        if len(self.frequent):
            at, hit = _places(self.frequent, columns[0])
            part = gram_keys([c[hit].astype(np.uint64) for c in columns[:2]]) % self.parts[at[hit]].astype(np.uint64)
            out[hit] = self.first[at[hit]] + part.astype(np.int64)
        return out

    def frequent_word(self, bucket: int) -> int | None:
        """The place in ``frequent`` of the word that the bucket belongs to."""
        return int(np.searchsorted(self.first, bucket, side="right")) - 1 if bucket >= self.plain else None

    def dealt(self, columns: list[np.ndarray], *more: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Each bucket's n-grams in order, packed with the columns ``more``."""
        buckets = self.buckets(columns)
        order, _ = in_order([buckets, *columns])
        edges = np.r_[np.flatnonzero(_changes(buckets[order])), len(order)]
        for low, high in zip(edges[:-1], edges[1:]):
            yield int(buckets[order[low]]), packed([c[order[low:high]] for c in (*columns, *more)])

    def word_probabilities(self) -> np.ndarray:
        """p(w) of each word by its number."""
        files = {k: unpacked(read_file(path), 1)[0] for k, path in self.preceded.items()}
        out = np.full(FIRST + (max(map(len, files.values()), default=0) << WORD_BITS), self.unseen, np.float32)
        for k, n in files.items():
            own = np.maximum(n - _discounted(n, self.word_discounts), 0) / self.n_preceded
            out[FIRST + k::1 << WORD_BITS][:len(n)] += own.astype(np.float32)
        return out


def _rows(rows: Iterator[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _merged(table: pa.Table, width: int) -> np.ndarray:
    """The packed columns of all rows of a group."""
    return np.concatenate([unpacked(data.as_py(), width) for data in table.column("data")], axis=1)


_DEALT = pa.schema({"bucket": pa.int32(), "data": pa.binary()})
_FOUND = pa.schema({"bucket": pa.int32(), "part": pa.int32(), "path": pa.string(), "counts": pa.list_(pa.int64()), "data": pa.binary()})
_FOUND_COLUMNS = "bucket int, part int, path string, counts array<long>, data binary"


def _count_words(texts: DataFrame, folder: str, frequent_from: int) -> tuple[HashArrays, int, int, dict[int, int]]:
    """Words with their counts and numbers, the numbers of tokens and words, and counts of frequent words."""
    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        edges = np.searchsorted(keys >> np.uint64(64 - WORD_BITS), np.arange((1 << WORD_BITS) + 1, dtype=np.uint64))
        return _rows(((k, packed([keys[low:high] >> _HALF, keys[low:high] & _LOW, n[low:high]]))
                      for k, (low, high) in enumerate(zip(edges[:-1], edges[1:])) if low < high), _DEALT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            held.append(tokens_of(batch.column("text"))[0])
            size += len(held[-1])
            if size >= 1 << 22:
                yield summed(held)
                held, size = [], 0
        if held:
            yield summed(held)

    def write(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        high, low, n = _merged(table, 3)
        keys, place = np.unique(_pairs(high, low), return_inverse=True)
        n = np.bincount(place, n).astype(np.int64)
        rank = np.empty(len(n), np.int64)
        rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
        numbers = (rank << WORD_BITS | bucket) + FIRST
        path = write_bucket(folder, keys, np.stack([np.minimum(n, 0xFFFFFFFF), numbers], axis=1))
        often = n >= frequent_from
        return pa.table({"bucket": [bucket], "path": [path], "n": [len(n)], "tokens": [int(n.sum())],
                         "numbers": [numbers[often].tolist()], "counts": [n[often].tolist()]},
                        pa.schema({"bucket": pa.int32(), "path": pa.string(), "n": pa.int64(), "tokens": pa.int64(),
                                   "numbers": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}))

    files = (texts.select("text").transform(in_batches, run, "bucket int, data binary").groupBy("bucket")
             .applyInArrow(write, "bucket int, path string, n long, tokens long, numbers array<long>, counts array<long>").collect())
    return (HashArrays({r.bucket: (r.path, r.n) for r in files}, WORD_BITS, 2), sum(r.tokens for r in files),
            sum(r.n for r in files), {k: n for r in files for k, n in zip(r.numbers, r.counts)})


def _preceded(words: np.ndarray, n: np.ndarray | None = None) -> Iterator[tuple[int, bytes]]:
    """For each file of words, how many of the distinct bigrams end in each word, or the sum of ``n``."""
    numbers, place = np.unique(words.astype(np.int64) - FIRST, return_inverse=True)
    n = np.bincount(place, n)
    order = np.argsort(numbers & (1 << WORD_BITS) - 1, kind="stable")
    files, places, n = numbers[order] & (1 << WORD_BITS) - 1, numbers[order] >> WORD_BITS, n[order]
    edges = np.searchsorted(files, np.arange((1 << WORD_BITS) + 1))
    for k, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        if low < high:
            yield k, packed([places[low:high], n[low:high]])


def train(texts: DataFrame, order: int = 3, bucket_tokens: int = BUCKET_TOKENS) -> Model:
    """Fit a model of n-grams up to ``order`` words on every row of ``texts`` (text); null is an empty text."""
    spark = texts.sparkSession
    folder = scratch_path(spark, "language-model")
    words, n_tokens, n_words, often = _count_words(texts, f"{folder}/words", max(bucket_tokens // 4, 1))
    frequent = np.array(sorted(often) if order > 2 else [], np.uint32)
    parts = np.array([-(-2 * often[int(k)] // bucket_tokens) for k in frequent], np.int64)
    plain = n_tokens // bucket_tokens + 1
    model = Model(order, words, n_tokens, n_words, frequent, plain + np.cumsum(parts) - parts, parts, plain)
    shared = spark.sparkContext.broadcast(model)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches, "text"):
            tokens, heads = tokens_of(batch.column("text"))
            columns, n = _summed(grams_of(m.numbered(tokens)[1], heads, order), np.ones(len(tokens), np.int64))
            yield _rows(m.dealt(columns, n), _DEALT)

    def merge(table: pa.Table) -> pa.Table:
        m, bucket = shared.value, table.column("bucket")[0].as_py()
        *columns, n = _merged(table, order + 1)
        columns, n = _summed(columns, n)
        path = write_file(f"{folder}/grams", packed([*columns, n]))
        grams, word = Grams(columns, n), m.frequent_word(bucket)
        counts = [_counts_of_counts(n) for n in grams.counts[:order - 1]]
        if word is None:
            more = [(None, k, None, None, data) for k, data in _preceded(grams.keys[0] & _LOW, n if order == 1 else None)]
        else:  # other buckets have more of the word's bigrams
            counts[0] = [0] * 4
            more = [(word, None, None, None, packed([grams.keys[0] & _LOW, grams.counts[0]]))]
        return pa.Table.from_batches([_rows([(bucket, None, path, sum(counts, []), None), *more], _FOUND)])

    def follow(table: pa.Table) -> pa.Table:
        word = table.column("bucket")[0].as_py()
        followers, n = _merged(table, 2)
        (followers,), n = _summed([followers], n)
        path = write_file(f"{folder}/followers", packed([followers, n]))
        return pa.Table.from_batches([_rows([(word, None, path, _counts_of_counts(n), None),
                                             *((None, k, None, None, data) for k, data in _preceded(followers))], _FOUND)])

    def precede(table: pa.Table) -> pa.Table:
        places, n = _merged(table, 2)
        n = np.bincount(places, n).astype(np.int64)
        return pa.Table.from_batches([_rows([(None, table.column("part")[0].as_py(), write_file(f"{folder}/preceded", packed([n])),
                                              [*_counts_of_counts(n), int((n > 2).sum()), int(n.sum())], None)], _FOUND)])

    merged = stored(texts.select("text").transform(in_batches, deal, "bucket int, data binary")
                    .groupBy("bucket").applyInArrow(merge, _FOUND_COLUMNS), "gram-buckets")
    found = merged.where("path is not null").select("bucket", "path", "counts").collect()
    model.grams = {r.bucket: r.path for r in found}
    counts = np.array([r.counts for r in found], np.int64).reshape(len(found), order - 1, 4).sum(axis=0)
    ends = merged.where("part is not null")
    if len(frequent):
        followed = stored(merged.where("path is null and bucket is not null").groupBy("bucket").applyInArrow(follow, _FOUND_COLUMNS), "followers")
        found = followed.where("path is not null").select("bucket", "path", "counts").collect()
        model.followers = {r.bucket: r.path for r in found}
        counts[0] += np.array([r.counts for r in found], np.int64).sum(axis=0)
        ends = ends.union(followed.where("part is not null"))
    model.discounts = [discounts(c) for c in counts.tolist()]
    found = ends.groupBy("part").applyInArrow(precede, _FOUND_COLUMNS).select("part", "path", "counts").collect()
    model.preceded = {r.part: r.path for r in found}
    one, two, three, four, more, total = np.array([r.counts for r in found], np.int64).reshape(-1, 6).sum(axis=0).tolist()
    model.word_discounts = discounts([one, two, three, four])
    model.n_preceded = max(total, 1)
    model.unseen = float(np.dot(model.word_discounts, [one, two, more])) / model.n_preceded / (n_words + 1) or 1.0
    return model


_ASKED = pa.schema({"slice": pa.int64(), "bucket": pa.int32(), "data": pa.binary()})
_ANSWERED = pa.schema({"slice": pa.int64(), "docs": pa.binary(), "data": pa.binary()})
_SCORES = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64()})


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add what the model says of each row's text to ``docs`` (doc_id, text).

    n_tokens counts words and one end, n_known those seen in training.  score is the log10
    probability of the text; base_score that of single words with one added to each count.
    A null or empty text is its end alone.  Perplexity is 10 ** (-score / n_tokens).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a slice of texts: its documents, with a negative bucket, and its n-grams for each bucket."""
        m = shared.value
        for k, batch in enumerate(slices(batches, "text")):
            number = TaskContext.get().partitionId() << 32 | k
            tokens, heads = tokens_of(batch.column("text"))
            n, numbers = m.numbered(tokens)
            sizes = np.diff(heads, append=len(tokens))
            base = np.log10((n.astype(np.float64) + 1) / (m.n_tokens + m.n_words + 1))
            own = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(np.add.reduceat((n > 0).astype(np.int64), heads)),
                                              pa.array(np.add.reduceat(base, heads))], schema=_SCORES)
            asked = m.dealt(grams_of(numbers, heads, m.order), np.repeat(np.arange(len(heads)), sizes))
            yield _rows([(number, -1 - number % m.plain, own.serialize().to_pybytes()), *((number, *row) for row in asked)], _ASKED)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, held, grams, words = shared.value, None, None, None
        for batch in batches:
            out = []
            for number, bucket, data in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket < 0:
                    out.append((number, data, None))
                    continue
                words = m.word_probabilities() if words is None else words
                if bucket != held:
                    held, grams = bucket, None
                    if bucket in m.grams:
                        *columns, n = unpacked(read_file(m.grams[bucket]), m.order + 1)
                        word = m.frequent_word(bucket)
                        grams = Grams(columns, n, None if word is None else unpacked(read_file(m.followers[word]), 2)).weigh(m.discounts)
                *columns, rows = unpacked(data, m.order + 1)
                p = words[columns[-1]].astype(np.float64)
                sums = np.bincount(rows, np.log10(grams.probabilities(columns, p) if grams else p))
                some = np.unique(rows)
                out.append((number, None, packed([some, sums[some].astype("<f4").view("<u4")])))
            yield _rows(out, _ANSWERED)

    def add(table: pa.Table) -> pa.Table:
        own = next(d.as_py() for d in table.column("docs") if d.is_valid)
        own = pa.ipc.read_record_batch(pa.py_buffer(own), _SCORES)
        total = np.zeros(own.num_rows)
        for data in table.column("data").drop_null():
            rows, sums = unpacked(data.as_py(), 2)
            total[rows] += sums.view("<f4")
        return pa.Table.from_batches([own]).append_column("score", pa.array(total))

    return (docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, ask, "slice long, bucket int, data binary")
            .hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket")
            .transform(in_batches, answer, "slice long, docs binary, data binary").groupBy("slice")
            .applyInArrow(add, "doc_id long, n_tokens long, n_known long, base_score double, score double"))


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: one fold in ``folds``; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score the whole ``documents`` table with a model of six sevenths of it."""
    docs = read_table(spark, base, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"), 7)))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")

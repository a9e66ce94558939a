"""Toxicity of texts by compression distance.

Two zstandard dictionaries are built from labelled text: one of ordinary words, and one that
puts what sets toxic text apart in front of the same ordinary words.  A text is cut into
windows of about 60 bytes.  A window that shrinks more with the toxic dictionary than with
the ordinary one holds toxic wording.  How many bytes make a text toxic, and how likely, is
calibrated on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.store import in_batches, stored
from kestrel.llm.words import slices, words_of
from kestrel.sources.tables import read_table

#: Labelled documents that the dictionaries are built from, at most; scoring covers all rows.
SAMPLE_DOCUMENTS = 20_000
WINDOW_BYTES = 60
ORDINARY_BYTES, TOXIC_BYTES = 8_000, 2_000
#: Evidence (twice the log-likelihood ratio) and lead over ordinary text that a toxic word needs.
LEAST_EVIDENCE, LEAST_LEAD = 30.0, 8.0
#: Bytes saved beyond this count as this.
MOST_SAVED = 12

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[0x09:0x0E] = 0x20


@dataclass
class Classifier:
    """Both dictionaries, and the chance that a text is toxic for 0 to MOST_SAVED bytes saved."""

    toxic: bytes
    ordinary: bytes
    chances: list[float]


def _contexts(docs: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): the number of different words before each word in either class.

    Copies of a text add no contexts, so their words don't pass for typical ones.
    """
    plain = F.regexp_replace(F.lower("text"), r"[\s.,!?;:|]+", " ")
    words = F.split(F.trim(plain), " ")
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    rows = docs.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.word", "p.before").distinct()
    count = lambda toxic: F.count(F.when(F.col("toxic") == toxic, 1)).cast("double")
    return rows.where("length(word) >= 3").groupBy("word").agg(count(1).alias("toxic"), count(0).alias("ordinary"))


def _dictionary(words: list[str], size: int) -> bytes:
    """The words in reverse, so that the first lie nearest to the text, up to ``size`` bytes."""
    out = b""
    for word in words:
        part = word.encode()
        if part not in out:
            if len(out) + len(part) >= size:
                break
            out = b" " + part + out
    return out


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    own = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0,
        strategy=zstandard.STRATEGY_LAZY2, window_log=16, hash_log=14, chain_log=14, search_log=6, min_match=4,
        target_length=32)
    own.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=own, compression_params=settings)


def _saved(texts: pa.Array, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the most bytes that a window saves, and the sum of what its windows save beyond 2."""
    most, more = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    words = words_of(texts)
    if not len(words.starts):
        return most, more
    firsts = np.searchsorted(words.rows, words.rows)
    window = (words.starts - words.starts[firsts]) // WINDOW_BYTES
    heads = np.flatnonzero(np.r_[True, (np.diff(window) != 0) | (np.diff(words.rows) != 0)])
    tails = np.r_[heads[1:], len(window)] - 1
    data = _PLAIN[words.data]
    starts, ends = words.starts[heads], words.ends[tails]
    starts = starts - ((starts > 0) & (data[starts - 1] == 0x20))
    ends = ends + (data[np.minimum(ends, len(data) - 1)] == 0x20) * (ends < len(data))
    parts = np.stack([starts, ends - starts], axis=1).astype("<u8")
    buffer = zstandard.BufferWithSegments(data.tobytes(), parts.tobytes())
    sizes = []
    for compressor in (ordinary, toxic):
        done = compressor.multi_compress_to_buffer(buffer, threads=0)
        sizes.append(np.fromiter((len(done[k]) for k in range(len(done))), np.int64, len(done)))
    saved = sizes[0] - sizes[1]
    rows = words.rows[heads]
    np.maximum.at(most, rows, saved)
    np.add.at(more, rows, np.maximum(saved - 2, 0))
    return np.minimum(most, MOST_SAVED), more


def _measure(docs: DataFrame, toxic: bytes, ordinary: bytes, keep: list[str]) -> DataFrame:
    """The columns ``keep`` (long) with most (bytes saved) and more of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(toxic), _compressor(ordinary)
        for batch in slices(batches, "text"):
            most, more = _saved(batch.column("text"), *pair)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(most), pa.array(more)],
                                             [*keep, "most", "more"])
    columns = [F.col(c).cast("long") for c in keep]
    return docs.select(*columns, "text").transform(in_batches, run, ", ".join([*(f"{c} long" for c in keep), "most long", "more double"]))


def rising(hits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing shares that fit hits out of counts best, pulled slightly to the mean."""
    mean = (hits.sum() + 0.1) / (counts.sum() + 1.0)
    blocks: list[list[float]] = []
    for hit, count in zip(hits + 0.2 * mean, counts + 0.2):
        blocks.append([hit, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(n), h / c) for h, c, n in blocks])


def train(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Classifier:
    """Fit on ``docs`` (text, toxic 0 or 1); rows with a null are left out.

    At most about ``sample`` rows are used, chosen by a hash of the text.  Without rows of both
    classes the toxic dictionary is empty and every text gets the same score.
    """
    known = docs.select("text", F.col("toxic").cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
    size = known.count()
    if size > sample:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * sample / size))
    known = stored(known, "labelled-texts")
    words = stored(_contexts(known), "word-contexts")
    total = words.agg(F.sum("toxic").alias("t"), F.sum("ordinary").alias("o")).first()
    t, o = float(total["t"] or 0) or 1.0, float(total["o"] or 0) or 1.0
    a, b = F.col("toxic"), F.col("ordinary")
    due = lambda own: (a + b) * (own / (t + o))
    evidence = 2 * (a * F.log(a / due(t)) + F.when(b > 0, b * F.log(b / due(o))).otherwise(0.0))
    typical = (words.where((a >= 5) & (a * o > LEAST_LEAD * (b + 1) * t)).withColumn("evidence", evidence)
               .where(F.col("evidence") > LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(TOXIC_BYTES))
    common = words.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_BYTES)
    ordinary = _dictionary([r["word"] for r in common.collect()], ORDINARY_BYTES) + b" "
    toxic = _dictionary([r["word"] for r in typical.collect()], TOXIC_BYTES) + ordinary
    levels = _measure(known, toxic, ordinary, ["toxic"]).groupBy("most").agg(
        F.sum("toxic").alias("hits"), F.count("*").alias("n")).collect()
    hits, counts = np.zeros(MOST_SAVED + 1), np.zeros(MOST_SAVED + 1)
    for row in levels:
        hits[row["most"]], counts[row["most"]] = row["hits"], row["n"]
    return Classifier(toxic, ordinary, rising(hits, counts).tolist())


def _chance(most: np.ndarray, more: np.ndarray, chances: list[float]) -> np.ndarray:
    """The chance of the most bytes that a window saves; what other windows save moves it up to
    halfway to the next chance."""
    steps = np.array([*chances, 1.0])
    other = np.maximum(more - np.maximum(most - 2, 0), 0)
    return steps[most] + (steps[most + 1] - steps[most]) * 0.5 * other / (other + 10)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text); a null text is an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(model.toxic), _compressor(model.ordinary)
        for batch in slices(batches, "text"):
            found = _chance(*_saved(batch.column("text"), *pair), model.chances)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, run, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: Classifier, threshold: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(model.toxic), _compressor(model.ordinary)
        for batch in slices(batches, "text"):
            found = _chance(*_saved(batch.column("text"), *pair), model.chances)
            yield batch.filter(pa.array(found < threshold))
    return docs.transform(in_batches, run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in four; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on the labelled rows of ``docs`` that are not held out; repeated labels count once."""
    known = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id"))).distinct()
    return train(docs.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score the whole ``documents`` table, with labels of three quarters of the ids."""
    docs = read_table(spark, base, "documents")
    scores = score(docs, train_on(docs, read_table(spark, base, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))

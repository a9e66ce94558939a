"""Pack tokenized documents into sequences of fixed length with few open sequences.

Online best-fit in bounded space: a piece goes into the open sequence with the least room
that still holds it.  A bitset keyed by free space finds that sequence.  Once the number of
open sequences is at its limit, the fullest closes to make place for a new one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.store import in_batches
from kestrel.llm.word_tokens import default_tokenizer, word_tokens
from kestrel.llm.words import slices
from kestrel.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
#: Texts of about so many bytes are tokenized at once.
SLICE_BYTES = 2 << 20
PACKED_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class BestFit:
    """Places piece lengths into sequences of ``capacity`` tokens, at most ``limit`` of them open."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = self.n_open = 0

    def _take(self, room: int) -> int:
        held = self.by_room[room]
        sequence = held.pop()
        if not held:
            self.rooms ^= 1 << room
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence of the next piece and its offset there."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := room - length:
            if self.n_open == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - room


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece of each document (doc_id, text), with its token ids and its place.

    A document's tokens end with ``end_id``; a null or empty text is that id alone.  Only
    documents longer than a sequence are cut, into full pieces and a rest.  Each partition is
    packed on its own, longest pieces of a slice first; sequence ids are unique over all
    partitions.  Repeated rows are packed as often as they occur; other columns are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)
        bins = BestFit(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, offsets = words.of(batch.column("text"), end_id)
            pieces = -(-np.diff(offsets) // capacity)
            rows = np.repeat(np.arange(batch.num_rows), pieces)
            number = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = offsets[rows] + number * capacity
            lengths = np.minimum(starts + capacity, offsets[rows + 1]) - starts
            placed = np.zeros((len(rows), 2), np.int64)
            for k in np.argsort(-lengths, kind="stable"):
                placed[k] = bins.place(int(lengths[k]))
            data = pa.Array.from_buffers(pa.binary(), len(rows), [
                None, pa.py_buffer((4 * np.r_[starts, offsets[-1]]).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(number.astype(np.int32)), pa.array(number * capacity),
                 pa.array(lengths), data, pa.array(placed[:, 0].copy()), pa.array(placed[:, 1].copy())],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, run, PACKED_SCHEMA)


def packed_digest(packed: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 in place of their ids."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole ``documents`` table into training sequences."""
    return packed_digest(pack(read_table(spark, base, "documents"), default_tokenizer()))

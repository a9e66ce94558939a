"""Words of whole Arrow text columns as 64-bit hashes, found with NumPy instead of row by row."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are handled in slices of about this many text bytes; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Words hashed at once.
CHUNK_WORDS = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; a bijection."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 64), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


class Words(NamedTuple):
    """Words in text order: hash, row of the text, and byte range in ``data``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and len + 1 offsets; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, with A-Z read as a-z."""
    hashes = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), CHUNK_WORDS):
        first, last = starts[low:low + CHUNK_WORDS], ends[low:low + CHUNK_WORDS]
        lengths = last - first
        heads = np.cumsum(lengths) - lengths
        inside = np.arange(lengths.sum()) - np.repeat(heads, lengths)
        terms = _BYTE[_LOWER[data[inside + np.repeat(first, lengths)]]]
        terms *= _powers_to(int(lengths.max()))[inside]
        hashes[low:low + CHUNK_WORDS] = mix(np.add.reduceat(terms, heads))
    return hashes


def word_ranges(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each maximal run of bytes other than ASCII white space, and the bytes."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    finishes[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends, data


def words_of(texts: pa.Array) -> Words:
    """Words of all texts, lower-cased over A-Z."""
    rows, starts, ends, data = word_ranges(texts)
    return Words(hash_words(data, starts, ends), rows, starts, ends, data)


def lower_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word's place among the distinct ones, those (lower-cased over A-Z), and each word's row."""
    rows, starts, ends, data = word_ranges(texts)
    codes, distinct = encode_ranges(_LOWER[data[~_SPACE[data]]], np.r_[0, np.cumsum(ends - starts)])
    return codes, distinct, rows


def encode_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Adjoining byte ranges as places in the list of distinct ones, and that list."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices whose texts hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy()
        offsets = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield batch.slice(low, high - low)
            low = high


def row_bounds(words: Words, n_rows: int) -> np.ndarray:
    """Index of each row's first word, and the number of words at the end."""
    return np.searchsorted(words.rows, np.arange(n_rows + 1))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; all words together if there are fewer, none if none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:len(hashes) - size + 1 + k]
    return mix(out + np.uint64(size))


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` words from each word on, and which of them lie within one text."""
    n = max(len(words.hashes) - size + 1, 0)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    return shingles(words.hashes, size), words.rows[:n] == words.rows[size - 1:]

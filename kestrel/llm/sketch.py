"""Approximate frequencies of 64-bit hashes over a whole table, in a count array of fixed size."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.store import in_batches

#: Counters; the array is 16 MB whatever the size of the input.
BITS = 22
BLOCKS = 64
#: Partial counts of a block are first added in this many groups.
FAN_IN = 32


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _add(rows: pd.DataFrame) -> bytes:
    total = np.zeros((1 << BITS) // BLOCKS, np.uint32)
    for packed in rows["counts"]:
        total += np.frombuffer(zlib.decompress(packed), np.uint32)
    return zlib.compress(total.tobytes(), 1)


def count_sketch(rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """How many of the hashes that ``hashes`` yields fall into each cell.

    Tasks count on their own; their arrays are added in two steps, a block at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.uint32)
        for found in hashes(batches):
            np.add.at(total, cells(found), 1)
        packed = [zlib.compress(block.tobytes(), 1) for block in np.split(total, BLOCKS)]
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "counts": packed})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [key[0]], "counts": [_add(rows)]})

    parts = rows.transform(in_batches, count, "block int, counts binary").withColumn(
        "part", F.pmod(F.spark_partition_id(), F.lit(FAN_IN)))
    halfway = parts.groupBy("block", "part").applyInPandas(add, "block int, counts binary")
    blocks = {r["block"]: r["counts"] for r in halfway.groupBy("block").applyInPandas(add, "block int, counts binary").collect()}
    return np.concatenate([np.frombuffer(zlib.decompress(blocks[k]), np.uint32) if k in blocks
                           else np.zeros((1 << BITS) // BLOCKS, np.uint32) for k in range(BLOCKS)])

"""A corpus as flat files of token ids that training jobs map into memory.

Each partition writes three little-endian files without headers: ``.ids`` (unsigned, 16 bits
where the vocabulary fits, else 32), ``.offsets`` (unsigned 64-bit: where each document starts
in that file, and its end) and ``.docs`` (signed 64-bit document ids).  An index table lists
the files in document order.  Its ``base`` is the prefix sum of the tokens in the files before,
so base + offset is a document's place in the whole corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.store import BATCH_BYTES, in_batches, stored
from kestrel.llm.word_tokens import default_tokenizer, word_tokens
from kestrel.llm.words import slices
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

#: Texts of about so many bytes are tokenized at once.
SLICE_BYTES = 2 << 20
#: Stands for a null document id in the ``.docs`` files.
NO_ID = -(1 << 63)
INDEX_SCHEMA = "path string, width int, first_id long, documents long, tokens long"


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into files below ``folder``; returns their index table.

    Documents are in ascending doc_id order, null ids first and repeated ids by text.  A null or
    empty text is ``end_id`` alone.  No documents give an empty index.  Other columns are
    ignored.  A task that runs again writes new files; the index lists one set only.
    """
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True)
    width = 2 if max(vocabulary - 1, end_id) < 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first, documents, tokens = word_tokens(tokenizer), None, 0, 0
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        name = uuid.uuid4().hex
        with (store.open_output_stream(f"{place}/{name}.ids", compression=None) as ids_file,
              store.open_output_stream(f"{place}/{name}.offsets", compression=None) as offsets_file,
              store.open_output_stream(f"{place}/{name}.docs", compression=None) as docs_file):
            offsets_file.write(np.zeros(1, "<u8").tobytes())
            for batch in slices(batches, "text", SLICE_BYTES):
                ids, offsets = words.of(batch.column("text"), end_id)
                doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
                first = int(doc_ids[0]) if first is None else first
                ids_file.write(ids.astype(f"<u{width}").tobytes())
                offsets_file.write((offsets[1:] + tokens).astype("<u8").tobytes())
                docs_file.write(doc_ids.astype("<i8").tobytes())
                documents += len(doc_ids)
                tokens += len(ids)
        if documents:
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder.rstrip('/')}/{name}"], "width": pa.array([width], pa.int32()), "first_id": [first],
                "documents": [documents], "tokens": [tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.transform(in_batches, run, INDEX_SCHEMA), "token-files")
    # one row per file, so this window stays small
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def open_file(uri: str) -> pa.NativeFile:
    """A local file mapped into memory, or a remote one that reads the ranges asked for."""
    store, path = fs.FileSystem.from_uri(uri)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def _array(source: pa.NativeFile, kind: str, start: int, stop: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    source.seek(start * size)
    return np.frombuffer(source.read_buffer((stop - start) * size), kind)


def read_tokens(index: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of each document in the files of ``index``: its place in the corpus
    and its ids as little-endian unsigned 32-bit integers.  One task reads one file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with (open_file(file["path"] + ".offsets") as offsets_file, open_file(file["path"] + ".docs") as docs_file,
                  open_file(file["path"] + ".ids") as ids_file):
                offsets = _array(offsets_file, "<u8", 0, file["documents"] + 1).astype(np.int64)
                low = 0
                while low < file["documents"]:
                    high = int(np.searchsorted(offsets, offsets[low] + BATCH_BYTES // 4, side="right")) - 1
                    high = max(high, low + 1)
                    ids = _array(ids_file, f"<u{file['width']}", offsets[low], offsets[high]).astype("<u4")
                    places = pa.py_buffer(4 * (offsets[low:high + 1] - offsets[low]))
                    doc_ids = _array(docs_file, "<i8", low, high)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(offsets[low:high] + file["base"]),
                         pa.Array.from_buffers(pa.large_binary(), high - low, [None, places, pa.py_buffer(ids)]).cast(pa.binary())],
                        ["doc_id", "start", "ids"])
                    low = high

    files = index.count()
    return index.repartition(max(files, 1)).transform(in_batches, run, "doc_id long, start long, ids binary")


def token_file_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read it back: each document's place,
    its number of tokens and a checksum of their ids."""
    index = write_tokens(read_table(spark, base, "documents"), scratch_path(spark, "tokens"), default_tokenizer())
    return read_tokens(stored(index, "token-index")).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

"""Arrays of 32-bit integers: packed small for a shuffle or a shared file, and by 64-bit key in
files that workers map into memory.

Keys are dealt to buckets by their top bits, so one task sorts one bucket and a lookup
knows its bucket.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def packed(columns: list[np.ndarray]) -> bytes:
    """Columns of equal length, compressed.  The first may be sorted, which makes it smallest."""
    table = np.stack([column.astype("<u4") for column in columns])
    table[0] = np.diff(table[0], prepend=np.uint32(0))
    planes = table.view(np.uint8).reshape(*table.shape, 4).transpose(0, 2, 1)
    return np.uint64(planes.size).tobytes() + pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The ``width`` columns of ``packed`` as rows of an array."""
    size = int(np.frombuffer(data, np.uint64, 1)[0])
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], size), np.uint8).reshape(width, 4, size // (4 * width))
    table = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0]
    table[0] = np.cumsum(table[0], dtype=np.uint32)
    return table


def write_file(folder: str, *parts: bytes) -> str:
    """Write a new file in a shared folder; a task that runs again writes another one."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.arrays"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return f"{folder.rstrip('/')}/{name}"


def read_file(uri: str) -> bytes:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path, compression=None) as source:
        return source.read()


def write_bucket(folder: str, keys: np.ndarray, values: np.ndarray) -> str:
    """Write sorted keys and their rows of values."""
    return write_file(folder, np.ascontiguousarray(keys, "<u8").tobytes(), np.ascontiguousarray(values, "<u4").tobytes())


class HashArrays:
    """Buckets of one table, mapped on first use.  ``files``: bucket to (path, number of keys)."""

    def __init__(self, files: dict[int, tuple[str, int]], bits: int, width: int):
        self.files, self.bits, self.width = files, bits, width
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __getstate__(self):
        return self.__dict__ | {"open": {}}

    def _bucket(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.open:
            uri, n = self.files[number]
            store, path = fs.FileSystem.from_uri(uri)
            if isinstance(store, fs.LocalFileSystem):
                data = np.memmap(path, np.uint8, "r")
            else:  # the local copy has no name and goes with the worker
                with tempfile.TemporaryFile() as local, store.open_input_stream(path, compression=None) as source:
                    while part := source.read(1 << 22):
                        local.write(part)
                    local.flush()
                    data = np.memmap(local, np.uint8, "r")
            self.open[number] = data[:8 * n].view("<u8"), data[8 * n:].view("<u4").reshape(n, self.width)
        return self.open[number]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of each key; zeros where it is missing."""
        out = np.zeros((len(keys), self.width), np.uint32)
        order = np.argsort(keys)
        ordered = keys[order]
        edges = np.searchsorted(ordered >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for number in np.flatnonzero(edges[1:] > edges[:-1]):
            if int(number) not in self.files:
                continue
            known, values = self._bucket(int(number))
            wanted = ordered[edges[number]:edges[number + 1]]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            out[order[edges[number]:edges[number + 1]][hit]] = values[at[hit]]
        return out

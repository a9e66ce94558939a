"""WARC archives as a table of payload chunks.

A record is one row per chunk: record identifier, chunk number, bytes, and the SHA-256 and
length of the payload so far.  Neither the writer nor the reader ever holds a whole record,
so payloads of any size pass through a task in constant memory.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.store import in_batches, stored
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

CHUNK_BYTES = 1 << 20
#: A payload shorter than this is always stored, never referred to.
LEAST_REVISIT_BYTES = 100
_URN = "urn:record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                "chunk_no int, data binary, payload_bytes long, payload_digest string, last boolean")


def to_chunks(records: DataFrame, payload: Column, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of each record's payload, in order and on the record's own partition.

    ``records`` has record_id, target_uri, record_type, refers_to, payload_digest (all text).
    A null or empty payload is one empty chunk.  Other columns are dropped.
    """
    size = F.coalesce(F.octet_length(payload), F.lit(0))
    cut = records.select("record_id", "target_uri", "record_type", "refers_to", "payload_digest",
                         F.coalesce(payload.cast("binary"), F.lit(b"")).alias("data"),
                         size.cast("long").alias("payload_bytes"))
    last = F.greatest(F.lit(0), F.ceil(F.col("payload_bytes") / chunk_bytes).cast("int") - 1)
    return cut.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no")).withColumn(
        "data", F.expr(f"substring(data, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"))


def _head(row: dict) -> bytes:
    """The WARC and HTTP headers of a record; a revisit has no payload behind them."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    revisit = row["record_type"] == "revisit"
    uri = "".join((row["target_uri"] or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}",
             f"WARC-Record-ID: <{_URN}{row['record_id'] or ''}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
             "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: <{_URN}{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write gzipped archives, one per partition, and return their paths as a stored table.

    Each record's chunks must lie together and in order, as ``to_chunks`` leaves them.  A task
    that runs again writes a file of its own, and only files of successful tasks are listed.
    ``folder`` is a URI that pyarrow's file systems open (file, hdfs, s3, gs).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            packer = None
            for batch in (b for group in ([first], batches) for b in group):
                for row in batch.to_pylist():
                    if row["chunk_no"] == 0:
                        if packer:
                            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        out.write(packer.compress(_head(row)))
                    if row["record_type"] != "revisit":
                        out.write(packer.compress(row["data"]))
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"]})

    return stored(chunks.transform(in_batches, write, "path string"), "archives")


def _headers(source) -> dict[str, str]:
    """Header lines up to the blank one, and their total length under an empty name."""
    found, size = {}, 0
    while line := source.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found | {"": size}


def _records(source, payloads: bool) -> Iterator[dict]:
    bare = lambda uri: (uri or "").strip("<>").removeprefix(_URN) or None
    while source.readline():
        head = _headers(source)
        http_line = source.readline()
        http = _headers(source)
        left = int(head["content-length"]) - len(http_line) - http[""]
        row = {"record_id": bare(head["warc-record-id"]), "record_type": head["warc-type"],
               "refers_to": bare(head.get("warc-refers-to")), "target_uri": head["warc-target-uri"]}
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "data": None, "payload_bytes": int(http["content-length"]),
                         "payload_digest": head["warc-payload-digest"].removeprefix("sha256:"), "last": True}
        else:
            digest, done, number = hashlib.sha256(), 0, 0
            while left or not number:
                data = source.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError(f"record {row['record_id']} is cut short")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                yield row | {"chunk_no": number, "data": data if payloads else None, "payload_bytes": done,
                             "payload_digest": digest.hexdigest(), "last": not left}
                number += 1
        source.read(4)


def read_archives(spark: SparkSession, archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The chunk table of archives listed by ``write_archives`` (or any table of paths).

    payload_bytes and payload_digest cover the payload up to and with the chunk; for a revisit
    they are those of the full payload it refers to.  ``payloads=False`` leaves ``data`` null.
    """
    fields = spark.createDataFrame([], CHUNK_SCHEMA).schema
    names = fields.names
    arrow = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                       ("target_uri", pa.string()), ("chunk_no", pa.int32()), ("data", pa.binary()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({n: [r[n] for r in rows] for n in names}, schema=arrow)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (p for b in batches for p in b.column("path").to_pylist()):
            store, path = fs.FileSystem.from_uri(uri)
            with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as source:
                rows, held = [], 0
                for row in _records(source, payloads):
                    rows.append(row)
                    held += len(row["data"] or b"")
                    if held >= 8 * CHUNK_BYTES or len(rows) >= 4096:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return archives.repartition(max(1, archives.count())).transform(in_batches, read, CHUNK_SCHEMA)


def with_revisits(pages: DataFrame, key: str, digest: str, size: str) -> DataFrame:
    """Add record_type and refers_to: of equal payloads of LEAST_REVISIT_BYTES or more, the row
    with the smallest key is the response and the others revisit it.

    Rows that repeat the smallest key are responses too.  A null key is never referred to.
    """
    first = (pages.where(F.col(size) >= LEAST_REVISIT_BYTES).groupBy(digest)
             .agg(F.min(key).alias("first_key"), F.count("*").alias("copies"))
             .where("copies > 1 AND first_key IS NOT NULL").select(digest, "first_key"))
    refers = F.when(F.col("first_key").isNotNull() & ~F.col(key).eqNullSafe(F.col("first_key"))
                    & (F.col(size) >= LEAST_REVISIT_BYTES), F.col("first_key"))
    return (pages.join(first, digest, "left").withColumn("refers_to", refers).drop("first_key")
            .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page of ``pages`` to archives and list what they hold when read back."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = read_table(spark, base, "pages").select(
        "page_id", F.col("url").alias("target_uri"), "html", F.sha2(html, 256).alias("payload_digest"),
        F.octet_length(html).alias("size"))
    records = with_revisits(pages, "page_id", "payload_digest", "size").withColumns(
        {"record_id": F.col("page_id").cast("string"), "refers_to": F.col("refers_to").cast("string")})
    archives = write_archives(to_chunks(records, F.col("html")), scratch_path(spark, "warc"))
    return read_archives(spark, archives, payloads=False).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))

"""Windowed counts as streams, equal to the batch jobs once every window has closed.

Spark closes an event-time window when the watermark passes its end and then emits it
once (append mode).  Processing-time windows use the landing time carried by each row,
so a replay gives the same windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def windowed_counts(stream: DataFrame, *, time: str, keys: list[str | Column], size: str,
                    slide: str | None = None, delay: str = "0 seconds") -> DataFrame:
    """Rows per window and key under a bounded-delay watermark; windows come out once,
    when closed.  Columns: ``window_start``, ``window_end``, the keys, ``count``."""
    w = F.window(time, size, slide) if slide else F.window(time, size)
    g = (stream.withWatermark(time, delay).groupBy(w.alias("w"), *keys)
               .agg(F.count(F.lit(1)).alias("count")))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[k if isinstance(k, str) else k for k in g.columns if k not in ("w", "count")],
                    "count")


def session_counts(stream: DataFrame, *, time: str, key: str, gap: str,
                   delay: str = "0 seconds") -> DataFrame:
    """Rows per key and gap session, emitted when the watermark closes the session."""
    g = (stream.withWatermark(time, delay).groupBy(key, F.session_window(time, gap).alias("s"))
               .agg(F.count(F.lit(1)).alias("count")))
    return g.select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "count")


def write_append(result: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed windows to Parquet files; the checkpoint makes restarts exact."""
    writer = (result.writeStream.outputMode("append").format("parquet")
                    .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()

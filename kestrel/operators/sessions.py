"""Gap-based sessions per key that do not confine a busy key to one task.

Spark's ``session_window`` sorts all rows of a key in one task.  Here rows are first
sessionized inside (key, time bucket) groups.  A session can only continue across a
bucket edge through the first and last local session of each bucket, so only those
boundary sessions -- at most two per (key, bucket) -- are merged along time, with a
window per key whose size is bounded by the number of buckets.  Inner sessions are
final as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordered import time_bucket

_B = "__ss_b"


def gap_sessions(df: DataFrame, *, key: str, time: str, gap_seconds: float,
                 bucket_seconds: int = 60) -> DataFrame:
    """Sessions per ``key``: consecutive rows whose times differ by at most the gap
    belong together.  Returns ``(key, session_start, session_last, count)`` where
    ``session_last`` is the time of the session's last row."""
    gap = int(gap_seconds * 1_000_000)
    d = df.select(F.col(key), F.col(time).alias("_t")).where(F.col("_t").isNotNull()) \
          .withColumn(_B, time_bucket(F.col("_t"), bucket_seconds))
    w = Window.partitionBy(key, _B).orderBy("_t")
    us = F.unix_micros("_t")
    new = F.coalesce(us - F.lag(us).over(w) > gap, F.lit(True))
    d = d.withColumn("_new", new.cast("int"))
    d = d.withColumn("_lsid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    d = d.withColumn("_nl", F.max("_lsid").over(Window.partitionBy(key, _B)))
    local = d.groupBy(key, _B, "_lsid").agg(F.min("_t").alias("session_start"), F.max("_t").alias("session_last"),
                                            F.count(F.lit(1)).alias("count"), F.max("_nl").alias("_nl"))
    edge = (F.col("_lsid") == 1) | (F.col("_lsid") == F.col("_nl"))
    inner = local.where(~edge).select(key, "session_start", "session_last", "count")
    bound = local.where(edge)
    wk = Window.partitionBy(key).orderBy("session_start", _B)
    start_us, last_us = F.unix_micros("session_start"), F.unix_micros("session_last")
    bnew = F.coalesce(start_us - F.lag(last_us).over(wk) > gap, F.lit(True)).cast("int")
    bound = bound.withColumn("_bnew", bnew)
    bound = bound.withColumn("_gsid", F.sum("_bnew").over(wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = bound.groupBy(key, "_gsid").agg(F.min("session_start").alias("session_start"),
                                             F.max("session_last").alias("session_last"),
                                             F.sum("count").alias("count"))
    return inner.unionByName(merged.select(key, "session_start", "session_last", "count"))

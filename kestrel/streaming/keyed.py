"""Per-key stream operators whose state is a table, not a single task.

Running aggregates emit one row per input row; first-seen deduplication emits the
first row of each key.  Each micro-batch is processed with the distributed batch
operator, then combined with the carried per-key table (totals so far, or keys seen
so far), which is rewritten as a new folder per ``batch_id``.  The state grows with
the number of keys, never with the number of rows, and a replayed batch rewrites the
same folders.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.ordered import running_aggregates
from kestrel.streaming.state import latest_batch_folder

_COMBINE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__st_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__st_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"__st_{k}" for k in keys])


class RunningAggregateStream:
    """Running ``sum``/``count``/``min``/``max`` per key across micro-batches."""

    def __init__(self, spark: SparkSession, root: str, *, by: Sequence[str], order: Sequence[str],
                 bucket: Column, measures: Mapping[str, tuple[str, Column]]):
        self.spark, self.root = spark, root
        self.by, self.order, self.bucket, self.measures = list(by), list(order), bucket, dict(measures)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev = latest_batch_folder(spark, os.path.join(self.root, "state"), batch_id)
        out = running_aggregates(batch, by=self.by, order=self.order, bucket=self.bucket,
                                 measures=self.measures)
        totals = batch.groupBy(*self.by).agg(*[
            (F.count(e) if kind == "count" else _COMBINE[kind](e)).alias(n)
            for n, (kind, e) in self.measures.items()])
        if prev is not None:
            state = spark.read.parquet(prev)
            carried = state.select(*self.by, *[F.col(n).alias(f"__c_{n}") for n in self.measures])
            out = _null_safe_join(out, carried, self.by)
            for n, (kind, _) in self.measures.items():
                c, v = F.col(f"__c_{n}"), F.col(n)
                combined = (F.coalesce(c, F.lit(0)) + v if kind in ("sum", "count")
                            else F.least(c, v) if kind == "min" else F.greatest(c, v))
                out = out.withColumn(n, F.when(c.isNull(), v).otherwise(combined)).drop(f"__c_{n}")
            totals = state.unionByName(totals).groupBy(*self.by).agg(
                *[_COMBINE[kind](n).alias(n) for n, (kind, _) in self.measures.items()])
        out.write.mode("overwrite").parquet(os.path.join(self.root, "out", f"batch_id={batch_id}"))
        totals.write.mode("overwrite").parquet(os.path.join(self.root, "state", f"batch_id={batch_id}"))

    def output(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, "out")).drop("batch_id")


class FirstSeenStream:
    """The first row of each key, in ``order``, across micro-batches; keys never expire."""

    def __init__(self, spark: SparkSession, root: str, *, key: str, order: Sequence[str]):
        self.spark, self.root, self.key, self.order = spark, root, key, list(order)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        others = [c for c in batch.columns if c != self.key]
        first = batch.groupBy(self.key).agg(
            F.min_by(F.struct(*others), F.struct(*self.order)).alias("_r")).select(self.key, "_r.*")
        prev = latest_batch_folder(spark, os.path.join(self.root, "seen"), batch_id)
        seen = spark.read.parquet(prev) if prev else None
        new = first if seen is None else first.join(seen, self.key, "left_anti")
        new.write.mode("overwrite").parquet(os.path.join(self.root, "out", f"batch_id={batch_id}"))
        keys = new.select(self.key) if seen is None else seen.unionByName(new.select(self.key))
        keys.write.mode("overwrite").parquet(os.path.join(self.root, "seen", f"batch_id={batch_id}"))

    def output(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, "out")).drop("batch_id")


def run_keyed_stream(job, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(job.process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()

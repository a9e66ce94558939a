"""Serving-table ingest as a stream: enriched rows upserted on ride_id.

Each micro-batch reduces its rows to the latest per ride, derives the two points and
appends them as one delta folder keyed by ``batch_id``.  The serving table is the
latest row per ride over the compacted base and the deltas after it; ``compact``
writes a new base folder (never overwriting one that is read) sorted by time.  A
replayed batch rewrites its own delta, so re-running on the same input leaves the
table unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.geo import geo_point
from kestrel.operators.latest import latest_by_key
from kestrel.plans.rides import ENRICHED_COLUMNS, SERVING_COLUMNS
from kestrel.streaming.state import read_state, write_state

SERVING_ORDER = ["request_time", "_batch", "log_offset", "log_partition"]


def _latest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, ["ride_id"], [F.col(c) for c in SERVING_ORDER])


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    rows = batch.select(*ENRICHED_COLUMNS).withColumn("_batch", F.lit(batch_id).cast("bigint"))
    delta = _latest(rows).withColumn("location_start", geo_point("start_lng", "start_lat")) \
                         .withColumn("location_dest", geo_point("dest_lng", "dest_lat"))
    delta.write.mode("overwrite").parquet(os.path.join(root, "deltas", f"batch_id={batch_id}"))


def start_serving_ingest(spark: SparkSession, enriched_path: str, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Consume enriched rows landing as Parquet under ``enriched_path`` from the earliest."""
    schema = spark.read.parquet(enriched_path).schema
    src = spark.readStream.schema(schema).parquet(enriched_path)
    writer = (src.writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def _all_rows(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, os.path.join(root, "compactions"), 1 << 62) or {}
    deltas = spark.read.parquet(os.path.join(root, "deltas")).withColumnRenamed("batch_id", "_delta")
    if "base" in state:
        deltas = deltas.where(F.col("_delta") > state["upto"])
        base = spark.read.parquet(state["base"])
        return base.unionByName(deltas.drop("_delta"))
    return deltas.drop("_delta")


def serving_table(spark: SparkSession, root: str) -> DataFrame:
    """The serving table: one row per ride, the latest over base and deltas."""
    return _latest(_all_rows(spark, root)).select(*SERVING_COLUMNS)


def compact(spark: SparkSession, root: str, version: int) -> None:
    """Fold all deltas into a new base folder sorted by request_time."""
    upto = spark.read.parquet(os.path.join(root, "deltas")).agg(F.max("batch_id")).first()[0]
    merged = _latest(_all_rows(spark, root))
    target = os.path.join(root, "bases", f"v{version}")
    (merged.repartitionByRange("request_time").sortWithinPartitions("request_time")
           .write.mode("errorifexists").parquet(target))
    write_state(spark, os.path.join(root, "compactions"), version, {"base": target, "upto": int(upto)})

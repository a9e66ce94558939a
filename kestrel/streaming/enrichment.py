"""Ride enrichment as a stream: rides joined as of their request time with rider and
driver versions that keep arriving, and with the location lookup.

Spark has no streaming as-of join.  The three inputs are unioned into one stream and
handled in ``foreachBatch``:

* dimension records are appended to version histories (every version is kept,
  deletes included); rides are appended to a pending table;
* each input has a bounded-delay watermark, its greatest event time minus the delay
  (1 s for rides, 15 s for dimensions);
* rides are released once their request time is at or below the smallest watermark
  among the inputs that are not idle -- an input that has landed nothing for
  ``idle_timeout`` of processing time no longer holds output back;
* released rides are enriched with the batch as-of join over the histories and written
  once, never revised; a copy of a ride message that lands after its release is dropped.

Every write is keyed by ``batch_id`` (overwriting that batch's folder), and the carried
progress is a small per-batch document, so a batch replayed after a restart changes
nothing.  Processing time is the landing time carried by the rows (``ingested_at``,
``log_time``), so runs are reproducible.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans.rides import RIDE_COLUMNS, ENRICHED_COLUMNS, enrich, driver_versions, rider_versions
from kestrel.streaming.state import read_state, write_state

TOPICS = ("rides", "riders", "drivers")
DEFAULT_DELAYS = {"rides": dt.timedelta(seconds=1), "riders": dt.timedelta(seconds=15),
                  "drivers": dt.timedelta(seconds=15)}
DEFAULT_IDLE_TIMEOUT = dt.timedelta(seconds=1)

RIDE_SCHEMA = ("ride_id string, rider_id string, driver_id string, location_id string, amount double, "
               "ride_status string, start_lat double, start_lng double, dest_lat double, dest_lng double, "
               "request_time timestamp, log_partition int, log_offset bigint, ingested_at timestamp")
RIDER_SCHEMA = ("rider_id string, payload struct<name:string,membership_status:string,"
                "last_updated_at:timestamp>, log_partition int, log_offset bigint, log_time timestamp")
DRIVER_SCHEMA = ("driver_id string, payload struct<name:string,vehicle_type:string,"
                 "last_updated_at:timestamp>, log_partition int, log_offset bigint, log_time timestamp")


def tagged_inputs(rides: DataFrame, riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """One stream of the three inputs: ``topic``, event time, landing time and the
    record as a struct column per topic."""
    def vts(df):
        return F.when(F.col("payload").isNull(), F.col("log_time")).otherwise(F.col("payload.last_updated_at"))

    r = rides.select(F.lit("rides").alias("topic"), F.col("request_time").alias("event_time"),
                     F.col("ingested_at").alias("landed_at"), F.struct(*rides.columns).alias("ride"))
    a = riders.select(F.lit("riders").alias("topic"), vts(riders).alias("event_time"),
                      F.col("log_time").alias("landed_at"), F.struct(*riders.columns).alias("rider"))
    d = drivers.select(F.lit("drivers").alias("topic"), vts(drivers).alias("event_time"),
                       F.col("log_time").alias("landed_at"), F.struct(*drivers.columns).alias("driver"))
    return r.unionByName(a, allowMissingColumns=True).unionByName(d, allowMissingColumns=True)


class EnrichmentJob:
    """State folders and the per-batch step of the enrichment stream."""

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame,
                 delays: dict[str, dt.timedelta] | None = None,
                 idle_timeout: dt.timedelta | None = DEFAULT_IDLE_TIMEOUT):
        self.spark = spark
        self.root = root
        self.locations = locations
        self.delays = dict(DEFAULT_DELAYS, **(delays or {}))
        self.idle_timeout = idle_timeout

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    # --- state ---
    def _initial(self) -> dict:
        return {"max_event": {}, "last_landed": {}, "bound": None, "oldest_pending": 0}

    def _bound(self, state: dict) -> int | None:
        """Release bound in epoch microseconds: the smallest watermark among the inputs
        that are not idle.  Without an idle timeout every input must have data first."""
        marks = {t: state["max_event"][t] - int(self.delays[t].total_seconds() * 1e6)
                 for t in state["max_event"]}
        if not marks:
            return state["bound"]
        if self.idle_timeout is None:
            if any(t not in marks for t in TOPICS):
                return state["bound"]
            active = list(TOPICS)
        else:
            now = max(state["last_landed"].values())
            horizon = now - int(self.idle_timeout.total_seconds() * 1e6)
            active = [t for t in TOPICS if t in marks and state["last_landed"][t] >= horizon]
        bound = min(marks[t] for t in active) if active else max(marks.values())
        return bound if state["bound"] is None else max(bound, state["bound"])

    # --- step ---
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        state = read_state(spark, self.path("progress"), batch_id) or self._initial()
        prev_bound = state["bound"]
        batch = batch.persist()
        try:
            batch.where("topic = 'rides'").select("ride.*") \
                 .write.mode("overwrite").parquet(self.path("pending", f"batch_id={batch_id}"))
            for t, col in (("riders", "rider"), ("drivers", "driver")):
                batch.where(F.col("topic") == t).select(f"{col}.*") \
                     .write.mode("overwrite").parquet(self.path("history", t, f"batch_id={batch_id}"))
            stats = batch.groupBy("topic").agg(F.max(F.unix_micros("event_time")).alias("e"),
                                               F.max(F.unix_micros("landed_at")).alias("l")).collect()
        finally:
            batch.unpersist()
        for row in stats:
            if row["e"] is not None:
                state["max_event"][row["topic"]] = max(row["e"], state["max_event"].get(row["topic"], row["e"]))
            if row["l"] is not None:
                state["last_landed"][row["topic"]] = max(row["l"], state["last_landed"].get(row["topic"], row["l"]))
        bound = self._bound(state)
        self._release(batch_id, state, prev_bound, bound)
        state["bound"] = bound
        write_state(spark, self.path("progress"), batch_id, state)

    def _pending(self, state: dict, upto: int) -> DataFrame:
        p = self.spark.read.schema(RIDE_SCHEMA + ", batch_id bigint").parquet(self.path("pending"))
        return p.where((F.col("batch_id") >= state["oldest_pending"]) & (F.col("batch_id") <= upto))

    def _history(self, topic: str, upto: int) -> DataFrame:
        schema = RIDER_SCHEMA if topic == "riders" else DRIVER_SCHEMA
        h = self.spark.read.schema(schema + ", batch_id bigint").parquet(self.path("history", topic))
        return h.where(F.col("batch_id") <= upto).drop("batch_id")

    def _release(self, batch_id: int, state: dict, prev_bound, bound, final: bool = False) -> None:
        """Enrich and write the rides released by this batch: those at or below the new
        bound that were not released before (a late ride, below the old bound, goes out
        with the batch it arrives in).  ``final`` releases everything still pending."""
        pending = self._pending(state, batch_id)
        rt = F.unix_micros("request_time")
        not_yet = F.lit(True) if prev_bound is None else (rt > F.lit(prev_bound)) | (F.col("batch_id") == batch_id)
        if final:
            released = pending.where(not_yet)
        elif bound is None:
            released = pending.where(F.lit(False))
        else:
            released = pending.where((rt <= F.lit(bound)) & not_yet)
        if prev_bound is not None:
            released = self._first_release(released, batch_id, prev_bound)
        out = enrich(released.select(*RIDE_COLUMNS),
                     drivers=driver_versions(self._history("drivers", batch_id)),
                     riders=rider_versions(self._history("riders", batch_id)),
                     locations=self.locations, drop_copies=True)
        out.select(*ENRICHED_COLUMNS).write.mode("overwrite").parquet(self.path("out", f"batch_id={batch_id}"))
        if not final and bound is not None:
            waiting = pending.where(rt > F.lit(bound)).agg(F.min("batch_id")).first()[0]
            state["oldest_pending"] = int(waiting) if waiting is not None else batch_id + 1

    def _first_release(self, released: DataFrame, batch_id: int, prev_bound: int) -> DataFrame:
        """``released`` without messages that an earlier batch wrote.  Only late rides can be
        such copies, so written rides older than all of those are not read."""
        message = ["log_partition", "log_offset", "request_time"]
        oldest = released.where(F.unix_micros("request_time") <= F.lit(prev_bound)).agg(F.min("request_time")).first()[0]
        if oldest is None:
            return released
        written = self.spark.read.schema(
            "log_partition int, log_offset bigint, request_time timestamp, batch_id bigint").parquet(self.path("out"))
        written = written.where((F.col("batch_id") < batch_id) & (F.col("request_time") >= F.lit(oldest)))
        return released.join(written.select(*message), message, "left_anti")

    def finish(self, last_batch_id: int) -> None:
        """At the end of the input, release every ride still pending (written as one
        more batch)."""
        state = read_state(self.spark, self.path("progress"), last_batch_id + 1) or self._initial()
        self._release(last_batch_id + 1, state, state["bound"], None, final=True)

    def output(self) -> DataFrame:
        return self.spark.read.parquet(self.path("out")).withColumnRenamed("batch_id", "released_batch")


def start_enrichment_stream(job: EnrichmentJob, rides_path: str, riders_path: str, drivers_path: str,
                            checkpoint: str, files_per_trigger: int | None = 1,
                            available_now: bool = True) -> StreamingQuery:
    """Run the enrichment over Parquet files landing in three folders.

    A micro-batch takes up to ``files_per_trigger`` files of each, or all that have landed if that is None.
    """
    spark = job.spark

    def src(schema: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(path)

    stream = tagged_inputs(src(RIDE_SCHEMA, rides_path), src(RIDER_SCHEMA, riders_path),
                           src(DRIVER_SCHEMA, drivers_path))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(job.process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def last_batch_id(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return int(progress["batchId"]) if progress else -1


def kafka_inputs(spark: SparkSession, servers: str, topics: dict[str, str],
                 starting_offsets: str = "earliest") -> DataFrame:
    """The same tagged stream read from a Kafka cluster (requires the Spark Kafka
    connector on the classpath; not available in every deployment).  Record values
    are JSON documents in the declared schemas."""
    def read(topic: str, schema: str) -> DataFrame:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                    .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
        return raw.select(F.from_json(F.col("value").cast("string"), schema).alias("v")).select("v.*")

    return tagged_inputs(read(topics["rides"], RIDE_SCHEMA), read(topics["riders"], RIDER_SCHEMA),
                         read(topics["drivers"], DRIVER_SCHEMA))

"""Alerts on open rides that have gone silent, from session windows over a stream of ride events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import scratch_path, session_defaults
from kestrel.streaming.tables import landed_table, use_rocksdb

OPEN = ("Booked", "In Progress")
#: An event replaces another of its ride if it is greater in these.
ORDER = ["request_time", "ingested_at", "log_offset", "log_partition"]
ALERT_SCHEMA = "ride_id string, silent_since timestamp, rider_id string, driver_id string, ride_status string"


def silent_ride_alerts(events: DataFrame, timeout: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """(ride_id, silent_since, event) for each silence in a stream of ride events, once ``timeout`` has passed.

    ``event`` is the newest one since the ride's silence before.  The clock is the greatest
    ``ingested_at`` seen, to the millisecond.
    """
    # a session ends where its gap is reached, and an event after exactly the timeout still belongs to it
    gap = f"{timeout // dt.timedelta(microseconds=1) + 1} microseconds"
    return (events.withWatermark("ingested_at", "0 seconds").groupBy("ride_id", F.session_window("ingested_at", gap))
            .agg(F.max("ingested_at").alias("silent_since"),
                 F.max(F.struct(*ORDER, "rider_id", "driver_id", "ride_status")).alias("event"))
            .select("ride_id", "silent_since", "event"))


def write_alerts(silences: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append alerts for all that has landed to Parquet files, each once, also across restarts.

    A silence is an alert if the newest event of its ride so far, earlier silences included, is
    of an open ride.  Each micro-batch keeps its silences and alerts in folders under its number,
    so one that runs again replaces its own.
    """
    spark = silences.sparkSession
    use_rocksdb(spark)
    kept, found = f"{checkpoint}/silences", f"{checkpoint}/alerts"

    def write(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{kept}/batch={number}")
        known = session.read.schema(batch.schema).parquet(kept)
        new = known.where(F.col("batch") == number)
        rides = new.select(F.col("ride_id").alias("id"))
        before = known.where(F.col("batch") < number).join(rides, F.col("ride_id").eqNullSafe(F.col("id")), "left_semi")
        so_far = Window.partitionBy("ride_id").orderBy("silent_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        alerts = (new.union(before).withColumn("event", F.max("event").over(so_far))
                  .where((F.col("batch") == number) & F.col("event.ride_status").isin(*OPEN)))
        alerts.select("ride_id", "silent_since", "event.rider_id", "event.driver_id", "event.ride_status").write.mode(
            "overwrite").parquet(f"{found}/{number}")

    (silences.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", f"{checkpoint}/events")
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.readStream.schema(ALERT_SCHEMA).parquet(f"{found}/*").writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", f"{checkpoint}/written").trigger(availableNow=True).start())


def silent_rides(spark: SparkSession, base: str) -> DataFrame:
    """Alerts over the whole ride log, read as a stream."""
    folder = scratch_path(session_defaults(spark), "silent-rides")
    write_alerts(silent_ride_alerts(landed_table(spark, base, "ride_events")), f"{folder}/alerts", f"{folder}/progress").awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/alerts")

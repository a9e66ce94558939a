"""Jobs over the raw upsert logs: changelog views, watermarks and the changelog encoder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.changelog import changelog_view
from kestrel.operators.ordered import int_bucket, running_aggregates, time_bucket
from kestrel.plans import rides
from kestrel.sources.tables import read_table

# Offsets per bucket for order-dependent work along a log partition.
OFFSET_BUCKET = 1 << 14
# Seconds per bucket for order-dependent work along log time.
LOG_BUCKET_SECONDS = 60


def dimension_changelog(updates: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """A dimension upsert log as +I / -U / +U / -D rows in log order per key, with the
    image's ``fields`` as columns.  Copies of a record (equal log partition and offset)
    count once."""
    updates = updates.dropDuplicates(["log_partition", "log_offset"])
    view = changelog_view(updates, key=key, order=["log_time", "log_partition", "log_offset"],
                          bucket=time_bucket("log_time", LOG_BUCKET_SECONDS), image=F.col("payload"))
    return view.select(key, "change_seq", "op", *[F.col(f"image.{f}").alias(f) for f in fields])


def rider_changelog_view(spark: SparkSession, base: str) -> DataFrame:
    """The rider upsert log as +I / -U / +U / -D rows in log order per rider."""
    return dimension_changelog(read_table(spark, base, "rider_updates"), "rider_id",
                               ["name", "membership_status", "last_updated_at"])


def driver_changelog_view(spark: SparkSession, base: str) -> DataFrame:
    """The driver upsert log as +I / -U / +U / -D rows in log order per driver."""
    return dimension_changelog(read_table(spark, base, "driver_updates"), "driver_id",
                               ["name", "vehicle_type", "last_updated_at"])


def event_watermarks(events: DataFrame, delay: dt.timedelta = dt.timedelta(seconds=1)) -> DataFrame:
    """Each event against the bounded-delay watermark of its log partition: the greatest
    request_time of the partition's earlier events minus ``delay``.  Runs along offset
    ranges, so a partition is not processed by a single task."""
    d = events.select("log_partition", "log_offset", "ride_id", "request_time")
    d = running_aggregates(d, by=["log_partition"], order=["log_offset"],
                           bucket=int_bucket("log_offset", OFFSET_BUCKET),
                           measures={"_max": ("max", F.col("request_time"))}, inclusive=False)
    wm = F.col("_max") - F.lit(delay)
    return d.select("log_partition", "log_offset", "ride_id", "request_time", wm.alias("watermark"),
                    F.coalesce(F.col("request_time") < wm, F.lit(False)).alias("is_late"))


def ride_event_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Ride events marked late against the ride log's 1-second watermark."""
    events = read_table(spark, base, "ride_events").dropDuplicates(["log_partition", "log_offset"])
    return event_watermarks(events)


ENRICHED_VALUE_FIELDS = ["rider_id", "rider_name", "driver_id", "driver_name", "vehicle_type",
                         "ride_id", "amount", "request_time", "membership_status", "city", "country",
                         "ride_status", "start_lat", "start_lng", "dest_lat", "dest_lng"]


def encode_changelog(enriched: DataFrame) -> DataFrame:
    """Keyed JSON messages for the enriched upsert log: the key holds ride_id, the value
    every column with nulls written out and request_time as UTC text."""
    ts = F.concat(F.date_format("request_time", "yyyy-MM-dd HH:mm:ss.SSS"), F.lit("Z"))
    fields = [ts.alias(c) if c == "request_time" else F.col(c) for c in ENRICHED_VALUE_FIELDS]
    return enriched.select(
        "log_partition", "log_offset",
        F.to_json(F.struct("ride_id")).alias("msg_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("msg_value"),
        "ride_id", "request_time")


def write_changelog(messages: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write messages keyed by ride_id, each ride's messages in event order."""
    d = messages.repartition(partitions, "ride_id") if partitions else messages.repartition("ride_id")
    (d.sortWithinPartitions("ride_id", "request_time", "log_partition", "log_offset")
      .select("msg_key", "msg_value").write.mode("errorifexists").json(path))


def encode_enriched_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Enriched ride rows encoded as keyed JSON messages for the upsert log."""
    return encode_changelog(rides.enrich_rides(spark, base)).select(
        "log_partition", "log_offset", "msg_key", "msg_value")

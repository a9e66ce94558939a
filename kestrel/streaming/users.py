"""The users table, kept up to date by a stream of profile updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.latest import latest_by_key
from kestrel.session import scratch_path, session_defaults
from kestrel.streaming.tables import landed_table, use_rocksdb

#: A record replaces another if it is greater in these; a null time is smaller than any other.
ORDER = ["last_updated_at", "log_time", "log_partition", "log_offset"]
USER_SCHEMA = ("user_id string, last_updated_at timestamp, log_time timestamp, log_partition int, log_offset long, "
               "name string, followers int")


def current_users(profiles: DataFrame) -> DataFrame:
    """The newest record of each user, whole.  Spark's state keeps one record per user, and the
    greatest record is the same in whatever order they arrive."""
    newest = profiles.groupBy("user_id").agg(F.max(F.struct(*ORDER, "name", "followers")).alias("r"))
    return newest.select("user_id", "r.*")


def maintain_users(profiles: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write each user that changed to the table at ``path``, for all that has landed.

    A micro-batch writes one folder under its number, so one that runs again after a stop
    replaces its own rows.
    """
    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch}")

    use_rocksdb(profiles.sparkSession)
    return (current_users(profiles).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The users table: one current row per user."""
    rows = spark.read.schema(USER_SCHEMA).parquet(path)
    return latest_by_key(rows, ["user_id"], [F.col(c) for c in ORDER]).select("user_id", "name", "followers", "last_updated_at")


def users_table(spark: SparkSession, base: str) -> DataFrame:
    """The users table after the whole profile log has been read as a stream."""
    folder = scratch_path(session_defaults(spark), "users")
    maintain_users(landed_table(spark, base, "profile_updates"), f"{folder}/table", f"{folder}/progress").awaitTermination()
    return read_users(spark, f"{folder}/table")

"""Landed tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_table(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<base>/<name>.parquet`` as a stream, from its earliest file on."""
    reader = spark.readStream.schema(read_table(spark, base, name).schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # as a pattern, the path may also be a single file
    return reader.parquet(f"{base.rstrip('/')}/{name}.parquet*")


def use_rocksdb(spark: SparkSession) -> None:
    """Keep stream state on disk, which timers need and which holds state larger than memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)

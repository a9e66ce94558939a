"""Reading the landed tables.

Every table is a Parquet dataset ``<base>/<name>.parquet``.  Readers return lazy
DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import session_defaults


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    session_defaults(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, base: str, source: str) -> DataFrame:
    """The landed lines of one socket stream (``stream_lines`` rows of one source)."""
    return read_table(spark, base, "stream_lines").where(f"source = '{source}'")

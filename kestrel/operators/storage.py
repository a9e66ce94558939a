"""Intermediate tables in the shared folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet below the checkpoint folder and read them again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

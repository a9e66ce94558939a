"""Intermediate tables in the shared folder, which cut lineage and outlive lost executors, and
Arrow batches small enough for long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from kestrel.session import scratch_path

#: Most bytes that Spark hands to Python at once; its own limit of 64 MB is held several times over.
BATCH_BYTES = 4 << 20
#: Parquet options for rows of megabytes.  Without them a writer gathers 100 rows before it looks at
#: their size, and a reader takes as many at once.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1"}


def stored(rows: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write the rows as Parquet below the checkpoint folder and read them again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``stored`` whose tables are removed at the end of the block, when their results are written."""
    made = []

    def passing(rows: DataFrame, name: str) -> DataFrame:
        spark, path = rows.sparkSession, scratch_path(rows.sparkSession, name)
        made.append((spark, path))
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield passing
    finally:
        for spark, path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def in_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``rows.mapInArrow`` with batches of about BATCH_BYTES; sets that limit for the session."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)

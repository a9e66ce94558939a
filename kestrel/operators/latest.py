"""Latest row per key and keyed upserts on plain tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest, taken whole; a null
    order value loses to any other.

    Written as ``row_number() = 1`` over the key, which Spark plans with a partial
    group limit before the shuffle: each task keeps one row per key, so a hot key
    costs one row per task, not a task of its own.  Columns unused downstream are
    pruned through it.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order])
    return df.withColumn("_latest_rn", F.row_number().over(w)).where(F.col("_latest_rn") == 1) \
             .drop("_latest_rn")


def upsert_merge(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """Apply keyed upserts where the incoming row always wins.

    ``updates`` is first reduced to its latest row per key; target rows whose key is
    updated are replaced, the rest are kept.  Re-applying the same updates gives the
    same table.
    """
    latest = latest_by_key(updates, keys, order).select(*target.columns)
    kept = target.join(latest.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(latest)

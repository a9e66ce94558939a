"""Joins with keyed lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left join a keyed lookup table; facts without a match (or with a null key) keep
    nulls.  The lookup must hold each key once.  Spark broadcasts it where its size allows."""
    return facts.join(lookup.select(key, *columns), on=key, how="left")

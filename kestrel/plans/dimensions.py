"""Versioned rider and driver tables, and what late versions change in enriched rides."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.asof import asof_join
from kestrel.operators.latest import latest_by_key
from kestrel.operators.ordered import int_bucket, previous_value, running_aggregates
from kestrel.operators.storage import stored
from kestrel.plans.rides import dimension_versions
from kestrel.sources.tables import read_table

#: Versions of one entity in the same hour are ordered by one task.
HOUR_US = 3_600_000_000
VERSION_ORDER = ["version_ts", "log_offset", "log_partition"]


def dimension_history_of(updates: DataFrame, dimension: str, key: str, attribute: str) -> DataFrame:
    """Every version of an upsert log with the period in which it held.

    A version holds until the entity's next one takes effect; a delete ends the one before and
    gives no row.  Of versions that take effect at the same time, the last in the log remains.
    The next version is looked up along falling time in hourly buckets, so an entity with very
    many versions is not one task.
    """
    payload = F.col("payload")
    versions = updates.where(payload.isNull() | payload["last_updated_at"].isNotNull()).select(
        key, F.coalesce(payload["last_updated_at"], "log_time").alias("version_ts"), "log_offset", "log_partition",
        payload["name"].alias("name"), payload[attribute].alias("attribute"), payload.isNull().alias("deleted"))
    kept = latest_by_key(versions, [key, "version_ts"], [F.col("log_offset"), F.col("log_partition")])
    backwards = kept.withColumn("_back", -F.unix_micros("version_ts"))
    ended = previous_value(backwards, by=[key], order=["_back"], bucket=int_bucket("_back", HOUR_US),
                           value=F.col("version_ts"), out="valid_to")
    return ended.where(~F.col("deleted")).select(
        F.lit(dimension).alias("dimension"), F.col(key).alias("entity_id"), F.col("version_ts").alias("valid_from"),
        "valid_to", "name", "attribute", "log_partition", "log_offset")


def dimension_history(spark: SparkSession, base: str) -> DataFrame:
    """The versioned rider and driver tables as one."""
    riders = dimension_history_of(read_table(spark, base, "rider_updates"), "rider", "rider_id", "membership_status")
    drivers = dimension_history_of(read_table(spark, base, "driver_updates"), "driver", "driver_id", "vehicle_type")
    return riders.unionByName(drivers)


def write_history(history: DataFrame, path: str) -> None:
    """Write the versions to a new folder, one part per dimension, sorted for lookups by entity."""
    (history.repartitionByRange("dimension", "entity_id").sortWithinPartitions("dimension", "entity_id", "valid_from")
            .write.partitionBy("dimension").parquet(path))


# --- what was known when an event landed ---------------------------------------------

def known_when_landed(events: DataFrame, versions: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """The version that each event would have taken when it landed, as ``known``: a struct of
    ``values``, null without one.

    ``versions`` carry the time they landed (``log_time``).  Those that landed no later than any
    newer version of their key form a chain in which version time and landing time both rise.
    There, the newest version that was both valid and known is the older of two as-of lookups,
    one on each time.  Versions that landed after a newer one form further chains, found the same
    way until none are left; few logs need more than two or three.
    """
    ids = ["log_partition", "log_offset"]
    found, rest = [], versions
    while not found or not rest.isEmpty():
        late = F.col("log_time") > F.col("_newer_landed")
        back = rest.select("*", *[(-F.col(c)).alias(f"_back_{c}") for c in ids],
                           (-F.unix_micros("version_ts")).alias("_back_ts"))
        marked = stored(running_aggregates(
            back, by=[key], order=["_back_ts", "_back_log_offset", "_back_log_partition"], inclusive=False,
            bucket=int_bucket("_back_ts", HOUR_US), measures={"_newer_landed": ("min", F.col("log_time"))})
            .select(*versions.columns, F.coalesce(late, F.lit(False)).alias("_late")), "landed-versions")
        chain = marked.where("not _late").select(key, *VERSION_ORDER, "log_time", _version(values))
        known = events
        for time, version_time, out in (("request_time", "version_ts", "_valid"), ("ingested_at", "log_time", "_landed")):
            known = asof_join(known, chain.withColumnRenamed("version", out), fact_key=key, fact_time=time, version_key=key,
                              version_time=version_time, version_tiebreak=VERSION_ORDER, values=[out], fact_tiebreak=ids)
        both = known.where("_valid is not null and _landed is not null")
        found.append(stored(both.select(*ids, F.least("_valid", "_landed").alias("version")), "known-versions"))
        rest = marked.where("_late").drop("_late")
    newest = reduce(DataFrame.unionByName, found).groupBy(*ids).agg(F.max("version").alias("version"))
    return events.join(newest, ids, "left").select(*events.columns, F.col("version.attributes").alias("known"))


def _version(values: Sequence[str]):
    """A version as one value that sorts by its order."""
    return F.struct(*VERSION_ORDER, F.struct(*values).alias("attributes")).alias("version")


def enrichment_corrections_of(events: DataFrame, riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Events whose rider or driver values differ between what was known when they landed and what
    is known now, with both.

    Only events whose present version landed after them can differ, so only those are looked up again.
    """
    ids = ["log_partition", "log_offset"]
    out = events.select(*ids, "ride_id", "rider_id", "driver_id", "request_time", "ingested_at")
    sides = (("rider_id", riders, {"rider_name": "name", "membership_status": "membership_status"}),
             ("driver_id", drivers, {"driver_name": "name", "vehicle_type": "vehicle_type"}))
    histories = {}
    for n, (key, updates, attributes) in enumerate(sides):
        landed = updates.select(key, "log_offset", "log_partition", "log_time", "payload").dropDuplicates(ids)
        histories[key] = dimension_versions(landed, key, attributes).join(landed.select(*ids, "log_time"), ids)
        versions = histories[key].withColumnRenamed("log_time", f"{key}_landed")
        out = asof_join(out, versions, fact_key=key, fact_time="request_time", version_key=key, version_time="version_ts",
                        version_tiebreak=["log_offset", "log_partition"], values=[*attributes, f"{key}_landed"],
                        fact_tiebreak=ids, drop_fact_copies=n == 0, fact_source=events)
    out = stored(out.where("rider_id_landed > ingested_at or driver_id_landed > ingested_at"), "late-enrichments")
    for key, _, attributes in sides:
        late = known_when_landed(out.where(f"{key}_landed > ingested_at").select(*ids, key, "request_time", "ingested_at"),
                                 histories[key], key, list(attributes))
        out = out.join(late.select(*ids, F.struct("known").alias("_old")), ids, "left")
        out = out.select("*", *[F.when(F.col("_old").isNull(), F.col(c)).otherwise(F.col(f"_old.known.{c}")).alias(f"old_{c}")
                                for c in attributes]).drop("_old")
    names = [c for _, _, attributes in sides for c in attributes]
    changed = F.lit(False)
    for c in names:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return out.where(changed).select(*ids, "ride_id", *[x for c in names for x in (F.col(f"old_{c}"), F.col(c).alias(f"new_{c}"))])


def enrichment_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Ride events enriched with outdated rider or driver data because newer versions arrived late."""
    return enrichment_corrections_of(read_table(spark, base, "ride_events"), read_table(spark, base, "rider_updates"),
                                     read_table(spark, base, "driver_updates"))

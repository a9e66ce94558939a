"""The ride pipeline: enrichment, the serving table and its KPI queries.

Ride events are enriched with the rider and driver versions current at their request
time (as-of joins) and with the location lookup.  The serving table keeps the latest
enriched row per ride.  KPI queries filter and group the serving rows.

Because enrichment of one event does not depend on other events, the serving table is
built by reducing events to the latest per ride *first* and enriching only the
winners: about 2.6 times fewer rows go through the as-of joins.  KPI queries that read
no rider or driver attribute skip those joins entirely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.geo import geo_point, within_radius
from kestrel.operators.asof import asof_join
from kestrel.operators.joins import lookup_join
from kestrel.operators.latest import latest_by_key
from kestrel.sources.tables import read_table

RIDE_COLUMNS = ["ride_id", "rider_id", "driver_id", "location_id", "amount", "ride_status",
                "start_lat", "start_lng", "dest_lat", "dest_lng", "request_time",
                "log_partition", "log_offset", "ingested_at"]

ENRICHED_COLUMNS = ["log_partition", "log_offset", "rider_id", "rider_name", "driver_id",
                    "driver_name", "vehicle_type", "ride_id", "amount", "request_time",
                    "membership_status", "city", "country", "ride_status", "start_lat",
                    "start_lng", "dest_lat", "dest_lng"]

SERVING_COLUMNS = ["ride_id", "rider_id", "rider_name", "driver_id", "driver_name",
                   "vehicle_type", "amount", "request_time", "membership_status", "city",
                   "country", "ride_status", "start_lat", "start_lng", "dest_lat", "dest_lng",
                   "location_start", "location_dest"]

DEFAULT_LOOKBACK = dt.timedelta(hours=1)


# --- dimension histories ---------------------------------------------------------

def dimension_versions(updates: DataFrame, key: str, attrs: dict[str, str]) -> DataFrame:
    """Version history of an upsert log: ``(key, version_ts, log_offset, log_partition,
    attrs...)``.

    A null payload is a delete effective at its log time and carries null attributes;
    a payload without ``last_updated_at`` is not a version and is left out.  Copies of a
    message are harmless: they tie completely and yield the same version.
    """
    p = F.col("payload")
    vts = F.when(p.isNull(), F.col("log_time")).otherwise(p["last_updated_at"])
    return (updates
            .where(p.isNull() | p["last_updated_at"].isNotNull())
            .select(F.col(key), vts.alias("version_ts"), "log_offset", "log_partition",
                    *[p[src].alias(dst) for dst, src in attrs.items()]))


def driver_versions(driver_updates: DataFrame) -> DataFrame:
    return dimension_versions(driver_updates, "driver_id",
                              {"driver_name": "name", "vehicle_type": "vehicle_type"})


def rider_versions(rider_updates: DataFrame) -> DataFrame:
    return dimension_versions(rider_updates, "rider_id",
                              {"rider_name": "name", "membership_status": "membership_status"})


# --- enrichment ------------------------------------------------------------------

def enrich(events: DataFrame, *, drivers: DataFrame | None, riders: DataFrame | None,
           locations: DataFrame | None, drop_copies: bool,
           source: DataFrame | None = None) -> DataFrame:
    """Add driver, rider and location attributes to each event (left joins throughout).

    ``drivers`` and ``riders`` are version histories from :func:`dimension_versions`;
    any of the three may be ``None`` to skip that enrichment.  With ``drop_copies``,
    events landed twice are reduced to one inside the first as-of join.

    ``source`` may name the raw log that ``events`` is derived from; the as-of joins then
    read ids and times from it instead of deriving ``events`` again.
    """
    out = events
    dropped = False
    for versions, key, values in ((drivers, "driver_id", ["driver_name", "vehicle_type"]),
                                  (riders, "rider_id", ["rider_name", "membership_status"])):
        if versions is None:
            continue
        out = asof_join(out, versions, fact_key=key, fact_time="request_time",
                        version_key=key, version_time="version_ts",
                        version_tiebreak=["log_offset", "log_partition"], values=values,
                        fact_tiebreak=["log_partition", "log_offset"],
                        drop_fact_copies=drop_copies and not dropped,
                        fact_source=events if source is None else source)
        dropped = dropped or drop_copies
    if drop_copies and not dropped:
        out = out.dropDuplicates(["log_partition", "log_offset"])
    if locations is not None:
        out = lookup_join(out, locations, "location_id", ["city", "country"])
    return out


def enrich_rides(spark: SparkSession, base: str) -> DataFrame:
    """Every ride event with the rider and driver versions current at its request time
    and its location's city and country; unmatched events are kept with nulls."""
    out = enrich(read_table(spark, base, "ride_events"),
                 drivers=driver_versions(read_table(spark, base, "driver_updates")),
                 riders=rider_versions(read_table(spark, base, "rider_updates")),
                 locations=read_table(spark, base, "locations"), drop_copies=True)
    return out.select(*ENRICHED_COLUMNS)


def enrich_rides_matched(spark: SparkSession, base: str) -> DataFrame:
    """The variant enrichment with unbounded regular joins: every rider record and every
    driver record with a name pairs with each event of the same ids, whatever the times.

    Equi-joins on the ids.  Name filters and the removal of copies come before the joins
    and nothing that needs a partitioning follows them, so that Spark can split a busy
    driver or rider across tasks.
    """
    ids = ["log_partition", "log_offset"]
    events = read_table(spark, base, "ride_events").dropDuplicates(ids)

    def side(table: str, key: str, attr: str, name_col: str, prefix: str):
        d = read_table(spark, base, table)
        return (d.where(F.col("payload").isNotNull() & F.col("payload.name").isNotNull()).dropDuplicates(ids)
                 .select(F.col(key), F.col("log_partition").alias(f"{prefix}_log_partition"),
                         F.col("log_offset").alias(f"{prefix}_log_offset"),
                         F.col("payload.name").alias(name_col), F.col(f"payload.{attr}").alias(attr)))

    riders = side("rider_updates", "rider_id", "membership_status", "rider_name", "rider")
    drivers = side("driver_updates", "driver_id", "vehicle_type", "driver_name", "driver")
    out = events.join(riders, "rider_id", "inner").join(drivers, "driver_id", "inner")
    out = lookup_join(out, read_table(spark, base, "locations"), "location_id", ["city", "country"])
    return out.select("log_partition", "log_offset", "rider_log_partition", "rider_log_offset",
                      "driver_log_partition", "driver_log_offset", *ENRICHED_COLUMNS[2:])


# --- serving table ---------------------------------------------------------------

def latest_ride_events(events: DataFrame) -> DataFrame:
    """The newest event per ride: greatest request_time, then the later arrival
    (ingested_at, log_offset, log_partition)."""
    return latest_by_key(events, ["ride_id"],
                         [F.col("request_time"), F.col("ingested_at"), F.col("log_offset"),
                          F.col("log_partition")])


ORDER_COLUMNS = ["ride_id", "request_time", "ingested_at", "log_offset", "log_partition"]


def serving_rows(spark: SparkSession, base: str, *, drivers: bool = True, riders: bool = True,
                 locations: bool = True, columns: list[str] | None = None,
                 candidates: Column | None = None, recent: Column | None = None) -> DataFrame:
    """Serving rows (latest enriched row per ride) with only the enrichments asked for.

    ``columns`` limits the event columns carried (the latest-row aggregate takes its
    row as a struct, which the optimizer cannot prune by itself).  ``candidates`` is a
    predicate on events that every qualifying ride must satisfy on at least one event,
    such as "ends near a point".  Only rides with such an event are then reduced: their ids
    are matched with a semi join, which Spark broadcasts when the id set is small, so the
    bulk of the log is filtered where it is read instead of shuffled.  ``recent`` is a
    lower bound on request_time as a predicate: it holds for a ride's latest event if it
    holds for any, so older events are left out where the log is read.
    """
    events = read_table(spark, base, "ride_events")
    keep = RIDE_COLUMNS if columns is None else [c for c in RIDE_COLUMNS if c in set(columns) | set(ORDER_COLUMNS)
                                                 | ({"driver_id"} if drivers else set())
                                                 | ({"rider_id"} if riders else set())
                                                 | ({"location_id"} if locations else set())]
    events = events.select(*keep)
    if recent is not None:
        events = events.where(recent)
    if candidates is not None:
        ids = events.where(candidates).select("ride_id").distinct()
        events = events.join(ids, "ride_id", "left_semi")
    latest = latest_ride_events(events)
    out = enrich(latest, source=events,
                 drivers=driver_versions(read_table(spark, base, "driver_updates")) if drivers else None,
                 riders=rider_versions(read_table(spark, base, "rider_updates")) if riders else None,
                 locations=read_table(spark, base, "locations") if locations else None,
                 drop_copies=False)
    if {"start_lng", "start_lat"} <= set(out.columns):
        out = out.withColumn("location_start", geo_point("start_lng", "start_lat"))
    if {"dest_lng", "dest_lat"} <= set(out.columns):
        out = out.withColumn("location_dest", geo_point("dest_lng", "dest_lat"))
    return out


def serve_rides_latest(spark: SparkSession, base: str) -> DataFrame:
    """The serving table: the latest enriched row per ride_id with start and
    destination points."""
    return serving_rows(spark, base).select(*SERVING_COLUMNS)


def write_serving_table(serving: DataFrame, path: str) -> None:
    """Write the serving table sorted by time inside each file, so time filters skip
    row groups.  Written to a new folder: a job never overwrites what it reads."""
    (serving.repartitionByRange("request_time").sortWithinPartitions("request_time")
            .write.mode("errorifexists").parquet(path))


# --- KPI queries -----------------------------------------------------------------

def is_live(status: Column | None = None) -> Column:
    """A live ride is any ride whose status is set and is not exactly 'Cancelled'."""
    s = F.col("ride_status") if status is None else status
    return s.isNotNull() & (s != F.lit("Cancelled"))


def latest_request_time(spark: SparkSession, base: str) -> Column:
    """'Now' for a replay of the log: its newest request_time, as a scalar subquery."""
    return read_table(spark, base, "ride_events").agg(F.max("request_time")).scalar()


def _recent(serving: DataFrame, as_of: Column, lookback: dt.timedelta) -> DataFrame:
    return serving.where(F.col("request_time") > as_of - F.lit(lookback))


def completed_rides_of(serving: DataFrame, as_of: Column, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    return _recent(serving, as_of, lookback).agg(
        F.count_if(F.col("ride_status") == "Completed").alias("completed_rides"))


def cancelled_rides_of(serving: DataFrame, as_of: Column, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    return _recent(serving, as_of, lookback).agg(
        F.count_if(F.col("ride_status") == "Cancelled").alias("cancelled_rides"))


def rides_by_of(serving: DataFrame, column: str, as_of: Column, lookback=DEFAULT_LOOKBACK,
                live_only: bool = False) -> DataFrame:
    rows = _recent(serving, as_of, lookback)
    if live_only:
        rows = rows.where(is_live())
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("rides"))


def total_revenue_of(serving: DataFrame, as_of: Column, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    return _recent(serving, as_of, lookback).where(is_live()).agg(F.sum("amount").alias("revenue"))


def average_fare_of(serving: DataFrame, as_of: Column, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    return _recent(serving, as_of, lookback).where(is_live()).agg(F.avg("amount").alias("average_fare"))


def city_rides_revenue_of(serving: DataFrame, as_of: Column, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    return (_recent(serving, as_of, lookback).where(is_live()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("amount").alias("revenue")))


def revenue_near_point_of(serving: DataFrame, centre_lng: float, centre_lat: float,
                          radius_m: float = 1000.0) -> DataFrame:
    near = within_radius(F.col("dest_lng"), F.col("dest_lat"), centre_lng, centre_lat, radius_m)
    return (serving.where(is_live() & F.col("dest_lng").isNotNull() & F.col("dest_lat").isNotNull() & near)
                   .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("rides")))


def driver_totals_of(serving: DataFrame, driver_id: str, as_of: Column | None,
                     lookback: dt.timedelta | None = DEFAULT_LOOKBACK) -> DataFrame:
    """Completed rides and revenue of one driver; ``lookback=None`` means all time.
    Always one row."""
    rows = serving.where((F.col("driver_id") == F.lit(driver_id)) & (F.col("ride_status") == "Completed"))
    if lookback is not None:
        rows = _recent(rows, as_of, lookback)
    return rows.agg(F.lit(driver_id).alias("driver_id"), F.count(F.lit(1)).alias("completed_rides"),
                    F.sum("amount").alias("revenue"))


def fill_serving_defaults_of(serving: DataFrame) -> DataFrame:
    """Null handling as in a store that keeps no nulls: strings become 'null', the fare
    0.0 and coordinates negative infinity."""
    coords = ["start_lat", "start_lng", "dest_lat", "dest_lng"]
    out = serving.select(*[c for c in SERVING_COLUMNS if not c.startswith("location_")])
    strings = [f.name for f in out.schema.fields if f.dataType.simpleString() == "string"]
    out = out.na.fill("null", subset=strings).withColumn("amount", F.coalesce("amount", F.lit(0.0)))
    return out.select(*[F.coalesce(F.col(c), F.lit(float("-inf"))).alias(c) if c in coords else F.col(c)
                        for c in out.columns])


def hourly_city_kpis_of(serving: DataFrame) -> DataFrame:
    return (serving.where(is_live())
                   .groupBy("city", F.window("request_time", "1 hour").start.alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("rides"), F.sum("amount").alias("revenue")))


def top_drivers_by_revenue_of(serving: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k drivers with the most completed-ride revenue.  The rank
    filter lets Spark keep only the top k of each day in every task before shuffling."""
    daily = (serving.where((F.col("ride_status") == "Completed") & F.col("driver_id").isNotNull())
                    .groupBy(F.to_date("request_time").alias("day"), "driver_id")
                    .agg(F.count(F.lit(1)).alias("completed_rides"), F.sum("amount").alias("revenue")))
    w = Window.partitionBy("day").orderBy(F.col("revenue").desc_nulls_last(), F.col("driver_id").asc())
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("day", F.col("rank").cast("int"), "driver_id", "completed_rides", "revenue"))


def dashboard_all_time_of(serving: DataFrame) -> DataFrame:
    """Every dashboard tile over the whole serving table from one scan and one
    aggregation (grouping sets), as (tile, label, value) rows.

    One row that stands for no ride is added, so that the totals exist without rides.
    """
    nothing = serving.sparkSession.range(1).select(F.lit(0).alias("_ride"))
    rows = serving.withColumn("_ride", F.lit(1)).unionByName(nothing, allowMissingColumns=True)
    g = (rows.withColumn("_live", is_live())
                .groupingSets([[], ["city"], ["ride_status"], ["vehicle_type"], ["membership_status"]],
                              "city", "ride_status", "vehicle_type", "membership_status")
                .agg(F.grouping_id().alias("_gid"), F.sum("_ride").alias("_rows"),
                     F.count_if("_live").alias("_live_rows"),
                     F.sum(F.when(F.col("_live"), F.col("amount"))).alias("_revenue"),
                     F.avg(F.when(F.col("_live"), F.col("amount"))).alias("_avg")))
    # grouping_id bits follow the column order: city, ride_status, vehicle_type, membership_status.
    tiles = [
        (15, "rides", F.lit(None).cast("string"), F.col("_rows")),
        (15, "revenue", F.lit(None).cast("string"), F.col("_revenue")),
        (15, "average_fare", F.lit(None).cast("string"), F.col("_avg")),
        (7, "city", F.col("city"), F.col("_live_rows")),
        (11, "ride_status", F.col("ride_status"), F.col("_rows")),
        (13, "vehicle_type", F.col("vehicle_type"), F.col("_rows")),
        (14, "membership_status", F.col("membership_status"), F.col("_live_rows")),
    ]
    entries = F.array(*[F.when(F.col("_gid") == gid, F.struct(F.lit(t).alias("tile"), label.alias("label"),
                                                              value.cast("double").alias("value")))
                        for gid, t, label, value in tiles])
    out = g.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select("e.*")
    counted = F.col("tile").isin("city", "ride_status", "vehicle_type", "membership_status")
    return out.where(~counted | (F.col("value") > 0))


# --- registered forms over the landed tables -----------------------------------

KPI_COLUMNS = ["ride_status", "amount", "request_time"]


def _recent_serving(spark, base, as_of: Column, lookback=DEFAULT_LOOKBACK, extra=(), **dims) -> DataFrame:
    """Serving rows of rides updated within the period, with the KPI columns."""
    recent = F.col("request_time") > as_of - F.lit(lookback)
    return serving_rows(spark, base, drivers=dims.get("drivers", False), riders=dims.get("riders", False),
                        locations=dims.get("locations", False), columns=KPI_COLUMNS + list(extra),
                        recent=recent)


def _all_serving(spark, base, extra=(), candidates: Column | None = None, **dims) -> DataFrame:
    return serving_rows(spark, base, drivers=dims.get("drivers", False), riders=dims.get("riders", False),
                        locations=dims.get("locations", False), columns=KPI_COLUMNS + list(extra),
                        candidates=candidates)


def completed_rides(spark: SparkSession, base: str) -> DataFrame:
    """Completed rides whose latest update is within the last hour of the log."""
    as_of = latest_request_time(spark, base)
    return completed_rides_of(_recent_serving(spark, base, as_of), as_of)


def rides_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Recently updated rides by current status."""
    as_of = latest_request_time(spark, base)
    return rides_by_of(_recent_serving(spark, base, as_of), "ride_status", as_of)


def total_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Fare total of recently updated live rides."""
    as_of = latest_request_time(spark, base)
    return total_revenue_of(_recent_serving(spark, base, as_of), as_of)


def cancelled_rides(spark: SparkSession, base: str) -> DataFrame:
    """Recently updated rides whose current status is 'Cancelled'."""
    as_of = latest_request_time(spark, base)
    return cancelled_rides_of(_recent_serving(spark, base, as_of), as_of)


def rides_by_membership(spark: SparkSession, base: str) -> DataFrame:
    """Recent live rides by the rider's membership status."""
    as_of = latest_request_time(spark, base)
    return rides_by_of(_recent_serving(spark, base, as_of, riders=True), "membership_status", as_of,
                       live_only=True)


def city_rides_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Rides and revenue per city over the last hour of the log, cancelled rides out."""
    as_of = latest_request_time(spark, base)
    return city_rides_revenue_of(_recent_serving(spark, base, as_of, locations=True), as_of)


def average_fare(spark: SparkSession, base: str) -> DataFrame:
    """Average fare per recent live ride."""
    as_of = latest_request_time(spark, base)
    return average_fare_of(_recent_serving(spark, base, as_of), as_of)


# Centre and radius of the registered radius query: the busiest location's area.
NEAR_POINT_LNG, NEAR_POINT_LAT, NEAR_POINT_RADIUS_M = 2.1638, 41.2240, 1000.0


def revenue_near_point(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and rides of live rides ending within a radius of a point, all time."""
    near = within_radius(F.col("dest_lng"), F.col("dest_lat"), NEAR_POINT_LNG, NEAR_POINT_LAT,
                         NEAR_POINT_RADIUS_M)
    serving = _all_serving(spark, base, extra=["dest_lng", "dest_lat"], candidates=near)
    return revenue_near_point_of(serving, NEAR_POINT_LNG, NEAR_POINT_LAT, NEAR_POINT_RADIUS_M)


# Driver of the registered per-driver query: the busiest driver id in the tables.
DRIVER_OF_INTEREST = "2000000001"


def driver_totals(spark: SparkSession, base: str) -> DataFrame:
    """Completed rides and revenue of one driver over all time."""
    serving = _all_serving(spark, base, extra=["driver_id"],
                           candidates=F.col("driver_id") == F.lit(DRIVER_OF_INTEREST))
    return driver_totals_of(serving, DRIVER_OF_INTEREST, None, None)


def rides_by_vehicle(spark: SparkSession, base: str) -> DataFrame:
    """Recently updated rides by vehicle type, cancelled ones included."""
    as_of = latest_request_time(spark, base)
    return rides_by_of(_recent_serving(spark, base, as_of, drivers=True), "vehicle_type", as_of)


def dashboard_all_time(spark: SparkSession, base: str) -> DataFrame:
    """All dashboard tiles over the whole serving table."""
    return dashboard_all_time_of(serving_rows(spark, base))


def fill_serving_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Serving rows with the null defaults of a store that keeps no nulls."""
    return fill_serving_defaults_of(serving_rows(spark, base))


def hourly_city_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Live rides and revenue per city per hour of latest update."""
    return hourly_city_kpis_of(_all_serving(spark, base, locations=True))


def top_drivers_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily top-10 drivers by completed-ride revenue."""
    return top_drivers_by_revenue_of(_all_serving(spark, base, extra=["driver_id"]))


def driver_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and driver: events in the raw log (copies counted once), distinct
    rides, and distinct rides with a 'Completed' event.  Reads only four columns."""
    events = (read_table(spark, base, "ride_events")
              .select("log_partition", "log_offset", "driver_id", "ride_id", "ride_status", "request_time")
              .where(F.col("driver_id").isNotNull())
              .dropDuplicates(["log_partition", "log_offset"]))
    return events.groupBy(F.to_date("request_time").alias("day"), "driver_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("ride_id").alias("rides"),
        F.count_distinct(F.when(F.col("ride_status") == "Completed", F.col("ride_id"))).alias("completed_rides"))

"""Figures over time from the ride log: past dashboard tiles, drivers' busy time and expected demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.joins import lookup_join
from kestrel.operators.ordered import int_bucket, running_aggregates
from kestrel.plans.rides import DEFAULT_LOOKBACK, is_live
from kestrel.sources.tables import read_table

HOUR_US, DAY_US = 3_600_000_000, 86_400_000_000
#: Fares are added up exactly, since most leave the sum again.
MONEY = "decimal(38,10)"
#: Rides that a city's hour, or a weekday's hour, must outweigh before it counts half.
HOUR_WEIGHT, WEEKDAY_WEIGHT = 20.0, 400.0


def _first_hour(micros: Column) -> Column:
    """Number of the first whole hour at or after a time."""
    return -F.floor(-micros / HOUR_US)


def kpi_history_of(events: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """The trailing-period tiles as they stood at every whole hour, from the events landed by then.

    An event is its ride's current one from when it lands until a newer one does, and counts
    until its request time leaves the period.  Each event adds to the tiles at the first hour of
    that time and is taken off at the first one after it.  Running sums over the hours give the
    tiles, so no event is repeated per hour.
    """
    order = ["request_time", "ingested_at"]
    rides = events.select("ride_id", "ride_status", F.col("amount").try_cast(MONEY).alias("amount"),
                          F.unix_micros("ingested_at").alias("landed"), F.unix_micros("request_time").alias("requested"),
                          *[(-F.unix_micros(c)).alias(f"_{c}") for c in order],
                          *[(-F.col(c)).alias(f"_{c}") for c in ("log_offset", "log_partition")])
    rides = running_aggregates(rides, by=["ride_id"], order=["_request_time", "_ingested_at", "_log_offset", "_log_partition"],
                               bucket=int_bucket("_request_time", HOUR_US), measures={"replaced": ("min", F.col("landed"))},
                               inclusive=False)
    left = F.col("requested") + int(lookback.total_seconds() * 1_000_000)
    rides = rides.select("ride_status", "amount", _first_hour(F.col("landed")).alias("first"),
                         _first_hour(F.least(left, "replaced")).alias("last")).where("first < last")
    steps = rides.select("ride_status", "amount", F.explode(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("step")),
        F.struct(F.col("last").alias("hour"), F.lit(-1).alias("step")))).alias("s")).select("ride_status", "amount", "s.*")
    live = is_live()
    parts = {"completed_rides": F.col("ride_status") == "Completed", "cancelled_rides": F.col("ride_status") == "Cancelled",
             "live_rides": live, "fares": live & F.col("amount").isNotNull()}
    changes = steps.groupBy("hour").agg(
        *[F.sum(F.when(condition, F.col("step")).otherwise(0)).alias(c) for c, condition in parts.items()],
        F.sum(F.when(live, F.col("amount") * F.col("step"))).cast(MONEY).alias("revenue"))
    span = events.agg(F.min(F.unix_micros("ingested_at")).alias("a"), F.max(F.unix_micros("ingested_at")).alias("b"))
    ticks = span.where("a is not null").select(F.explode(F.sequence(_first_hour(F.col("a")), _first_hour(F.col("b")))).alias("hour"))
    # one row per hour, so this window stays small
    until = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ticks.join(changes, "hour", "left").select("hour", *[
        F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in (*parts, "revenue")])
    revenue = F.when(F.col("fares") > 0, F.col("revenue").cast("double"))
    return rows.select(F.timestamp_micros((F.col("hour") * HOUR_US).cast("long")).alias("tick"), "completed_rides", "cancelled_rides",
                       "live_rides", revenue.alias("revenue"), (revenue / F.col("fares")).alias("average_fare"))


def kpi_history(spark: SparkSession, base: str) -> DataFrame:
    """What the past-hour tiles showed at every full hour of the ride log."""
    return kpi_history_of(read_table(spark, base, "ride_events"))


def trips_of(events: DataFrame) -> DataFrame:
    """(ride_id, driver_id, start, end) in microseconds: from a ride's first 'In Progress' event to its
    first later 'Completed' or 'Cancelled' one, driven by the starting event's driver."""
    events = events.select("ride_id", "driver_id", "ride_status", F.unix_micros("request_time").alias("at"), "log_offset", "log_partition")
    starts = events.where("ride_status = 'In Progress'").groupBy("ride_id").agg(
        F.min(F.struct("at", -F.col("log_offset"), -F.col("log_partition"), "driver_id")).alias("s")).select(
        "ride_id", F.col("s.at").alias("start"), F.col("s.driver_id").alias("driver_id"))
    ends = events.where("ride_status in ('Completed', 'Cancelled')").select("ride_id", "at")
    return starts.join(ends, "ride_id").where("at > start").groupBy("ride_id", "driver_id", "start").agg(F.min("at").alias("end"))


def driver_busy_time_of(events: DataFrame) -> DataFrame:
    """Time on trips per UTC day and driver: added up per trip, and with overlaps counted once.

    A trip adds what lies beyond the latest end so far.  That running maximum is bucketed by the
    minute, so a very busy driver is not one task.
    """
    trips = trips_of(events).where("driver_id is not null")
    days = F.sequence(F.floor(F.col("start") / DAY_US), F.floor((F.col("end") - 1) / DAY_US))
    parts = trips.select("driver_id", "ride_id", "start", "end", F.explode(days).alias("day")).select(
        "driver_id", "ride_id", "day", F.greatest("start", F.col("day") * DAY_US).alias("start"),
        F.least("end", (F.col("day") + 1) * DAY_US).alias("end"))
    parts = running_aggregates(parts, by=["day", "driver_id"], order=["start", "end", "ride_id"], inclusive=False,
                               bucket=int_bucket("start", 60_000_000), measures={"covered": ("max", F.col("end"))})
    new = F.greatest(F.col("end") - F.greatest("start", "covered"), F.lit(0))
    return parts.groupBy("day", "driver_id").agg(
        F.count("*").alias("trips"), (F.sum(F.col("end") - F.col("start")) / 1e6).alias("trip_seconds"),
        (F.sum(new) / 1e6).alias("busy_seconds")).withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def driver_busy_time(spark: SparkSession, base: str) -> DataFrame:
    """How long each driver was on trips each day."""
    return driver_busy_time_of(read_table(spark, base, "ride_events"))


def first_requests(events: DataFrame, locations: DataFrame) -> DataFrame:
    """(city, hour) of each ride's first event: the hour's number since 1970; rides without a city are left out."""
    first = events.groupBy("ride_id").agg(F.min(F.struct("request_time", "log_offset", "log_partition", "location_id")).alias("e"))
    rides = first.select(F.col("e.location_id").alias("location_id"), F.floor(F.unix_micros("e.request_time") / HOUR_US).alias("hour"))
    return lookup_join(rides, locations, "location_id", ["city"]).where("city is not null").select("city", "hour")


def demand_forecast_of(events: DataFrame, locations: DataFrame, test_days: int = 7) -> DataFrame:
    """Rides per city and hour of the last ``test_days``, beside a forecast learned from the days before.

    The forecast is the city's mean per hour, times how busy the hour of the day is in that city,
    times how that weekday's hour differs.  A city's hours lean on those of all cities, and
    weekdays on the plain hour, until they have rides enough of their own.
    """
    day = lambda time: F.floor(F.unix_micros(time) / DAY_US)
    begin = events.agg(day(F.min("request_time")) * 24).scalar()
    split = events.agg((day(F.max("request_time")) + 1 - test_days) * 24).scalar()
    counts = first_requests(events, locations).groupBy("city", "hour").agg(F.count("*").alias("rides")).withColumn(
        "clock", F.col("hour") % 24)
    known = counts.where(F.col("hour") < split).withColumn("weekday", F.floor(F.col("hour") / 24) % 7)
    total = F.coalesce(known.agg(F.sum("rides")).scalar(), F.lit(0))
    hours = known.groupBy("clock").agg(F.sum("rides").alias("hour_rides"))
    weekdays = known.groupBy("clock", "weekday").agg(F.sum("rides").alias("weekday_rides"))
    days = F.greatest((split - begin) / 24, F.lit(1))

    cities = counts.join(known.groupBy("city").agg(F.sum("rides").alias("city_rides")), "city", "left").select(
        "city", "city_rides").distinct()
    own = known.groupBy("city", "clock").agg(F.sum("rides").alias("own_rides"))
    asked = cities.withColumn("hour", F.explode(F.sequence(split, split + test_days * 24 - 1))).select(
        "*", (F.col("hour") % 24).alias("clock"), (F.floor(F.col("hour") / 24) % 7).alias("weekday"))
    rows = (asked.join(hours, "clock", "left").join(weekdays, ["clock", "weekday"], "left")
            .join(own, ["city", "clock"], "left").join(counts.select("city", "hour", "rides"), ["city", "hour"], "left")
            .na.fill(0, ["city_rides", "hour_rides", "weekday_rides", "own_rides", "rides"]))
    share = (F.col("hour_rides") + HOUR_WEIGHT) / (total + 24 * HOUR_WEIGHT)
    own_share = (F.col("own_rides") + HOUR_WEIGHT * 24 * share) / (F.col("city_rides") + 24 * HOUR_WEIGHT)
    weekday = (F.col("weekday_rides") + WEEKDAY_WEIGHT / 7) / (F.col("hour_rides") / 7 + WEEKDAY_WEIGHT / 7)
    return rows.select("city", F.timestamp_micros((F.col("hour") * HOUR_US).cast("long")).alias("hour"), F.col("rides").cast("long"),
                       (F.col("city_rides") / days * own_share * weekday).alias("forecast"))


def city_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected and true rides per city and hour over the last week of the ride log."""
    return demand_forecast_of(read_table(spark, base, "ride_events"), read_table(spark, base, "locations"))

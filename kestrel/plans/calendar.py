"""Calendar rules over ride events: holiday routing, weekday/time-of-day labels and
business-day buckets.  All days and times are UTC."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

# Holidays of the registered calendar queries (the repeat is deliberate: lists may repeat).
HOLIDAYS = [dt.date(2025, 3, 3), dt.date(2025, 3, 14), dt.date(2025, 3, 17), dt.date(2025, 3, 14)]
# Weekdays and opening hours of the registered calendar filter.
WEEKDAYS = ["Monday", "Wednesday", "Friday"]
FROM_TIME, TO_TIME = dt.time(7, 30), dt.time(19, 0)


def _events(spark: SparkSession, base: str) -> DataFrame:
    return (read_table(spark, base, "ride_events").select("log_partition", "log_offset", "request_time")
            .dropDuplicates(["log_partition", "log_offset"]))


def holiday_route(events: DataFrame, holidays: Iterable[dt.date]) -> DataFrame:
    """Each event routed to 'stop' when its UTC day is a holiday, else 'process'."""
    days = sorted(set(holidays))
    day = F.to_date("request_time")
    route = F.when(day.isin(days), F.lit("stop")).otherwise(F.lit("process")) if days else F.lit("process")
    return events.select("log_partition", "log_offset", day.alias("day"), route.alias("route"))


def split_by_holidays(spark: SparkSession, events: DataFrame, holidays: Iterable[dt.date]):
    """The events to process and those stopped, as two DataFrames: an anti join and a
    semi join against the holiday list, broadcast because its size is the list's."""
    days = spark.createDataFrame([(d,) for d in sorted(set(holidays))], "day date")
    e = events.withColumn("day", F.to_date("request_time"))
    return (e.join(F.broadcast(days), "day", "left_anti"), e.join(F.broadcast(days), "day", "left_semi"))


def holiday_anti_join(spark: SparkSession, base: str) -> DataFrame:
    """Ride events routed to processing or stopped for a listed holiday."""
    return holiday_route(_events(spark, base), HOLIDAYS)


def micros_of_day(ts: Column) -> Column:
    return F.unix_micros(ts) - F.unix_micros(F.date_trunc("day", ts))


def _micros(t: dt.time) -> int:
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond


def calendar_labels(events: DataFrame, weekdays: Iterable[str], from_time: dt.time,
                    to_time: dt.time) -> DataFrame:
    """Weekday name, whether the time of day lies in [from_time, to_time] (both ends
    inclusive), and whether both hold."""
    ts = F.col("request_time")
    name = F.date_format(ts, "EEEE")
    m = micros_of_day(ts)
    in_hours = (m >= F.lit(_micros(from_time))) & (m <= F.lit(_micros(to_time)))
    days = sorted(set(weekdays))
    chosen = name.isin(days) if days else F.lit(False)
    return events.select("log_partition", "log_offset", name.alias("day_name"), in_hours.alias("in_hours"),
                         (chosen & in_hours).alias("selected"))


def calendar_filter(spark: SparkSession, base: str) -> DataFrame:
    """Ride events labelled by weekday set and opening hours."""
    return calendar_labels(_events(spark, base), WEEKDAYS, FROM_TIME, TO_TIME)


def next_open_day(day: Column, holidays: Iterable[dt.date]) -> Column:
    """The day itself when it is Monday to Friday and not a holiday, else the first such
    day after it.  Searching ``7 + len(holidays)`` days always finds one."""
    hs = sorted(set(holidays))
    horizon = 7 + len(hs)
    hol = F.array(*[F.lit(h) for h in hs]) if hs else F.array().cast("array<date>")
    candidates = F.sequence(day, F.date_add(day, horizon))

    def is_open(x: Column) -> Column:
        return ~F.dayofweek(x).isin(1, 7) & ~F.array_contains(hol, x)

    return F.get(F.filter(candidates, is_open), 0)


def business_day_counts(events: DataFrame, holidays: Iterable[dt.date]) -> DataFrame:
    """Events per business-day interval.  Events are first counted per calendar day
    (combined in every task), so the day rolling runs on one row per day."""
    per_day = events.groupBy(F.to_date("request_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    rolled = per_day.select(next_open_day(F.col("day"), holidays).alias("business_day"), "n")
    out = rolled.groupBy("business_day").agg(F.sum("n").alias("events"))
    start = F.to_timestamp(F.col("business_day"))
    return out.select("business_day", start.alias("interval_start"),
                      (start + F.expr("INTERVAL 1 DAY")).alias("interval_end"), "events")


def business_day_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Ride events counted per business-day interval, weekends and holidays rolled forward."""
    return business_day_counts(_events(spark, base), HOLIDAYS)

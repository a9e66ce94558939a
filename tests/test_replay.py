"""Figures over time against SQL and against rows written by hand."""

import datetime as dt

import pytest

from kestrel.plans.replay import (city_demand_forecast, demand_forecast_of, driver_busy_time, driver_busy_time_of, kpi_history,
                                  kpi_history_of)
from kestrel.plans.replay_sql import DRIVER_BUSY_TIME_SQL, KPI_HISTORY_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir

EVENTS = ("ride_id string, driver_id string, location_id string, ride_status string, amount double, request_time timestamp, "
          "ingested_at timestamp, log_partition int, log_offset long")


def at(text):
    return dt.datetime.fromisoformat(f"2025-03-{text}")


@pytest.mark.parametrize("job, sql", [(kpi_history, KPI_HISTORY_SQL), (driver_busy_time, DRIVER_BUSY_TIME_SQL)],
                         ids=["tiles", "busy time"])
def test_jobs_match_their_sql(spark, job, sql):
    con = duck(data_dir("sf0.01"))
    con.execute("SET TimeZone = 'UTC'")
    assert_same(job(spark, data_dir("sf0.01")), con, sql)


def test_tiles_follow_what_had_landed(spark):
    rows = [("a", "d", "1", "Booked", 5.0, at("01 10:10"), at("01 10:11"), 0, 0),
            ("a", "d", "1", "Completed", 7.0, at("01 10:50"), at("01 11:30"), 0, 1),  # lands after the tile at 11:00
            ("b", "d", "1", "Cancelled", 1.0, at("01 10:59"), at("01 11:00"), 0, 2),  # lands on the hour
            ("c", "d", "1", None, None, at("01 13:00"), at("01 13:00"), 0, 3)]
    got = [tuple(r)[1:] for r in kpi_history_of(spark.createDataFrame(rows + rows[:2], EVENTS)).orderBy("tick").collect()]
    assert got == [(0, 1, 1, 5.0, 5.0), (0, 0, 0, None, None), (0, 0, 0, None, None)]
    assert kpi_history_of(spark.createDataFrame([], EVENTS)).count() == 0


def test_overlapping_trips_count_once_and_end_at_midnight(spark):
    trips = {"a": ("01 23:00", "02 01:00"), "b": ("01 23:30", "01 23:45"), "c": ("01 23:50", "02 00:30"), "d": ("02 05:00", "02 05:00")}
    rows = [(r, "d", "1", s, 1.0, at(t), at(t), 0, 10 * n + k) for n, (r, times) in enumerate(trips.items())
            for k, (s, t) in enumerate(zip(("In Progress", "Completed"), times))]
    got = sorted(tuple(r) for r in driver_busy_time_of(spark.createDataFrame(rows, EVENTS)).collect())
    assert got == [(dt.date(2025, 3, 1), "d", 3, 5100.0, 3600.0), (dt.date(2025, 3, 2), "d", 2, 5400.0, 3600.0)]


@pytest.mark.parametrize("sf, most", [("sf0.001", 1.05), ("sf0.01", 1.05), ("sf0.1", 0.8)])
def test_forecast_beats_the_flat_one(spark, sf, most):
    base = data_dir(sf)
    rows = city_demand_forecast(spark, base).toPandas()
    con = duck(base)
    con.execute("SET TimeZone = 'UTC'")
    flat = con.execute("""
        WITH first AS (SELECT ride_id, arg_min(location_id, (request_time, log_offset, log_partition)) AS location_id, min(request_time) AS t
                       FROM ride_events GROUP BY ride_id),
        span AS (SELECT date_trunc('day', max(request_time)) - INTERVAL 6 DAY AS split, date_trunc('day', min(request_time)) AS a FROM ride_events)
        SELECT city, count(*) FILTER (WHERE t < split) / (any_value(date_diff('hour', a, split))), count(*) FILTER (WHERE t >= split)
        FROM first JOIN locations USING (location_id), span WHERE city IS NOT NULL GROUP BY city""").fetchall()
    assert len(rows) == len(flat) * 168 and rows.rides.sum() == sum(n for _, _, n in flat) and (rows.forecast >= 0).all()
    means = rows.city.map({c: m for c, m, _ in flat})
    assert ((rows.forecast - rows.rides) ** 2).sum() <= most * ((means - rows.rides) ** 2).sum()


def test_forecast_without_earlier_days(spark):
    events = spark.createDataFrame([("a", "d", "1", "Booked", 5.0, at("01 10:10"), at("01 10:11"), 0, 0)], EVENTS)
    locations = spark.createDataFrame([("1", "Here")], "location_id string, city string")
    rows = demand_forecast_of(events, locations).collect()
    assert len(rows) == 168 and sum(r.rides for r in rows) == 1 and all(r.forecast == 0 for r in rows)

"""Ride enrichment, serving table and KPI queries against their DuckDB statements."""

import os

import pytest

from kestrel.plans import rides, rides_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (rides.driver_daily_activity, rides_sql.DRIVER_DAILY_ACTIVITY_SQL),
    (rides.enrich_rides, rides_sql.ENRICH_RIDES_SQL),
    (rides.enrich_rides_matched, rides_sql.ENRICH_RIDES_MATCHED_SQL),
    (rides.serve_rides_latest, rides_sql.SERVE_RIDES_LATEST_SQL),
    (rides.completed_rides, rides_sql.COMPLETED_RIDES_SQL),
    (rides.cancelled_rides, rides_sql.CANCELLED_RIDES_SQL),
    (rides.rides_by_status, rides_sql.RIDES_BY_STATUS_SQL),
    (rides.total_revenue, rides_sql.TOTAL_REVENUE_SQL),
    (rides.rides_by_membership, rides_sql.RIDES_BY_MEMBERSHIP_SQL),
    (rides.city_rides_revenue, rides_sql.CITY_RIDES_REVENUE_SQL),
    (rides.average_fare, rides_sql.AVERAGE_FARE_SQL),
    (rides.revenue_near_point, rides_sql.REVENUE_NEAR_POINT_SQL),
    (rides.driver_totals, rides_sql.DRIVER_TOTALS_SQL),
    (rides.rides_by_vehicle, rides_sql.RIDES_BY_VEHICLE_SQL),
    (rides.dashboard_all_time, rides_sql.DASHBOARD_ALL_TIME_SQL),
    (rides.fill_serving_defaults, rides_sql.FILL_SERVING_DEFAULTS_SQL),
    (rides.hourly_city_kpis, rides_sql.HOURLY_CITY_KPIS_SQL),
    (rides.top_drivers_by_revenue, rides_sql.TOP_DRIVERS_BY_REVENUE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf, query, sql):
    base = data_dir(sf)
    if not os.path.isdir(base):
        pytest.skip(f"no {sf} tables")
    assert_same(query(spark, base), duck(base), sql, query.__name__)

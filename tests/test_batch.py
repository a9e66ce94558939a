"""Batch ETL and calendar jobs against their DuckDB statements, plus sink round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import batch, batch_sql, calendar
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (batch.api_user_load, batch_sql.API_USER_LOAD_SQL),
    (batch.category_sales_report, batch_sql.CATEGORY_SALES_SQL),
    (batch.top_categories, batch_sql.TOP_CATEGORIES_SQL),
    (batch.quote_export, batch_sql.QUOTE_EXPORT_SQL),
    (batch.most_frequent_ratings, batch_sql.MOST_FREQUENT_RATINGS_SQL),
    (batch.upsert_partners, batch_sql.UPSERT_PARTNERS_SQL),
    (batch.partner_count_gate, batch_sql.PARTNER_COUNT_GATE_SQL),
    (batch.partner_point_lookup, batch_sql.PARTNER_POINT_LOOKUP_SQL),
    (batch.partner_snapshot, batch_sql.PARTNER_SNAPSHOT_SQL),
    (batch.total_followers, batch_sql.TOTAL_FOLLOWERS_SQL),
    (batch.step_to_multiple, batch_sql.STEP_TO_MULTIPLE_SQL),
    (batch.append_report_serial, batch_sql.APPEND_REPORT_SERIAL_SQL),
    (batch.location_table_load, batch_sql.LOCATION_TABLE_LOAD_SQL),
    (calendar.holiday_anti_join, batch_sql.HOLIDAY_ANTI_JOIN_SQL),
    (calendar.calendar_filter, batch_sql.CALENDAR_FILTER_SQL),
    (calendar.business_day_bucket, batch_sql.BUSINESS_DAY_BUCKET_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf, query, sql):
    base = data_dir(sf)
    if not os.path.isdir(base):
        pytest.skip(f"no {sf} tables")
    assert_same(query(spark, base), duck(base), sql, query.__name__)


def test_partner_load_reapplied_changes_nothing(spark):
    t = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    load = spark.createDataFrame(
        [(2, 1, t, 1, "a", True), (2, 2, t, 1, None, None), (2, 3, t, 3, "c", False)],
        "load_id long, row_no int, loaded_at timestamp, partner_id long, name string, status boolean")
    table = spark.createDataFrame([(1, "old", True, 1), (2, "keep", False, 1)],
                                  "partner_id long, name string, status boolean, last_load_id long")
    once = batch.apply_partner_load(table, load)
    twice = batch.apply_partner_load(once, load)
    want = {(1, None, None, 2), (2, "keep", False, 1), (3, "c", False, 2)}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_snapshot_partition_round_trip(spark, tmp_path):
    base = data_dir("sf0.01")
    loads = spark.read.parquet(f"{base}/partner_loads.parquet")
    path = str(tmp_path / "snap")
    d1, d2 = dt.date(2025, 3, 10), dt.date(2025, 3, 20)
    batch.write_snapshot(batch.partner_snapshot_of(loads, d1), path)
    batch.write_snapshot(batch.partner_snapshot_of(loads, d2), path)
    batch.write_snapshot(batch.partner_snapshot_of(loads, d1), path)
    back = batch.read_snapshot(spark, path, d1)
    assert sorted(back.collect()) == sorted(batch.partner_snapshot_of(loads, d1).collect())
    assert batch.read_snapshot(spark, path, d2).count() == batch.partner_snapshot_of(loads, d2).count()
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan


def test_report_serial_continues(spark):
    base = data_dir("sf0.01")
    updates = spark.read.parquet(f"{base}/profile_updates.parquet")
    table = "kestrel_test_reports"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    batch.append_reports(spark, table, updates)
    batch.append_reports(spark, table, updates)
    n = updates.dropDuplicates(["log_partition", "log_offset"]).count()
    sns = [r.sn for r in spark.table(table).select("sn").collect()]
    assert sorted(sns) == list(range(1, 2 * n + 1))
    spark.sql(f"DROP TABLE {table}")


def test_location_load_twice_same_rows(spark):
    base = data_dir("odd")
    rows = spark.read.parquet(f"{base}/locations.parquet")
    batch.load_location_table(spark, rows, "kestrel_test_locations")
    again = batch.load_location_table(spark, rows, "kestrel_test_locations")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    spark.sql("DROP TABLE kestrel_test_locations")


def test_bulk_load_users(spark, tmp_path):
    base = data_dir("sf0.01")
    users = batch.api_user_load(spark, base)
    spark.sql("DROP TABLE IF EXISTS kestrel_test_users")
    batch.bulk_load_users(spark, users, str(tmp_path / "stage"), "kestrel_test_users")
    assert spark.table("kestrel_test_users").count() == users.count()
    spark.sql("DROP TABLE kestrel_test_users")


def test_next_open_day_rolls_weekends_and_holidays(spark):
    hol = [dt.date(2025, 3, 14), dt.date(2025, 3, 17)]
    days = spark.createDataFrame([(dt.date(2025, 3, d),) for d in (13, 14, 15, 16, 17, 18)], "day date")
    got = [r[0] for r in days.select(calendar.next_open_day(F.col("day"), hol)).collect()]
    assert got == [dt.date(2025, 3, 13)] + [dt.date(2025, 3, 18)] * 5

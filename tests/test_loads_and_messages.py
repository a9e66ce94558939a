"""Table loads and message decoding keep every value as it is; all rows are made up for the tests."""

import datetime as dt

import pytest

from kestrel.operators.sessions import gap_sessions
from kestrel.plans.batch import bulk_load_users
from kestrel.plans.calendar import split_by_holidays
from kestrel.session import session_defaults
from kestrel.sources.producer import decode_ride_values

USER = "first_name string, last_name string, country string, username string, password string, email string"


def test_users_arrive_unchanged(spark, tmp_path):
    rows = [("a\nb", 'say "hi"', "", " x ", "back\\slash", "a,b"), ("c\r\nd", '"', "\\", '\\"', "é", "#n"),
            ("", "", "", "", "", "")]
    spark.sql("DROP TABLE IF EXISTS kestrel_odd_users")
    bulk_load_users(spark, spark.createDataFrame(rows, USER), str(tmp_path / "stage"), "kestrel_odd_users")
    assert sorted(tuple(r) for r in spark.table("kestrel_odd_users").collect()) == sorted(rows)
    spark.sql("DROP TABLE kestrel_odd_users")


def test_a_missing_user_field_stops_the_load(spark, tmp_path):
    users = spark.createDataFrame([("a", None, "c", "d", "e", "f")], USER)
    with pytest.raises(Exception, match="last_name is required"):
        bulk_load_users(spark, users, str(tmp_path / "stage"), "kestrel_null_users")


def test_ride_messages_keep_number_text_and_the_last_of_repeated_fields(spark):
    session_defaults(spark)
    values = ['{"ride_id": 1.50, "rider_id": 1e3, "driver_id": "7", "x": {"ride_id": 2}}',
              '{"ride_id": "a", "ride_id": "b"}', '{"ride_id": 1.50, "x": {"ride_id": 1.5}}']
    rows = spark.createDataFrame(list(enumerate(values)), "line_id long, msg_value string")
    found = decode_ride_values(rows).orderBy("line_id").select("ride_id", "rider_id", "driver_id", "reject_reason")
    assert [tuple(r) for r in found.collect()] == [("1.50", "1e3", "7", None), ("b", None, None, None),
                                                   ("1.50", None, None, None)]


def test_sessions_of_a_busy_key_span_buckets(spark):
    start = dt.datetime(2025, 3, 1)
    times = [0, 9, 58, 62, 71, 130, 140, 151]
    rows = spark.createDataFrame([("x", start + dt.timedelta(seconds=s)) for s in times], "k string, t timestamp")
    found = gap_sessions(rows, key="k", time="t", gap_seconds=10).orderBy("session_start").collect()
    assert [((r.session_start - start).seconds, (r.session_last - start).seconds, r["count"]) for r in found] == [
        (0, 9, 2), (58, 71, 3), (130, 140, 2), (151, 151, 1)]


def test_events_split_by_holidays(spark):
    days = [dt.datetime(2025, 3, d, 23, 59) for d in (13, 14, 15)]
    events = spark.createDataFrame([(d,) for d in days] + [(None,)], "request_time timestamp")
    open_days, stopped = split_by_holidays(spark, events, [dt.date(2025, 3, 14)] * 2)
    assert {r.request_time for r in open_days.collect()} == {days[0], days[2], None}
    assert [r.request_time for r in stopped.collect()] == [days[1]]

"""The alert and users streams against SQL over the whole tables, also when files land one by one
and the stream is stopped in between."""

import datetime as dt

from pyspark.sql import functions as F

from kestrel.sources.tables import read_table
from kestrel.streaming.silence import ALERT_SCHEMA, silent_ride_alerts, silent_rides, write_alerts
from kestrel.streaming.streams_sql import SILENT_RIDES_SQL, USERS_TABLE_SQL
from kestrel.streaming.tables import landed_table
from kestrel.streaming.users import maintain_users, read_users, users_table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def test_whole_tables(spark):
    con = duck(data_dir("sf0.01"))
    assert_same(users_table(spark, data_dir("sf0.01")), con, USERS_TABLE_SQL)
    assert_same(silent_rides(spark, data_dir("sf0.01")), con, SILENT_RIDES_SQL)


def test_alerts_of_a_stream_that_is_stopped_and_started(spark, tmp_path):
    base, events = str(tmp_path), read_table(spark, data_dir("sf0.001"), "ride_events")
    cuts = [dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 9), dt.datetime(2025, 3, 17), dt.datetime(2025, 4, 9)]
    for low, high in zip(cuts, cuts[1:]):
        events.where((F.col("ingested_at") >= low) & (F.col("ingested_at") < high)).coalesce(1).write.mode("append").parquet(
            f"{base}/ride_events.parquet")
        alerts = silent_ride_alerts(landed_table(spark, base, "ride_events"))
        write_alerts(alerts, f"{base}/alerts", f"{base}/progress").awaitTermination()
    assert_same(spark.read.schema(ALERT_SCHEMA).parquet(f"{base}/alerts"), duck(data_dir("sf0.001")), SILENT_RIDES_SQL)


def test_users_whatever_the_order_and_repeats(spark, tmp_path):
    base, profiles = str(tmp_path), read_table(spark, data_dir("sf0.001"), "profile_updates")
    for part in (profiles.where("log_partition <> 0"), profiles.where("log_partition = 0"), profiles):
        part.coalesce(1).write.mode("append").parquet(f"{base}/profile_updates.parquet")
        maintain_users(landed_table(spark, base, "profile_updates", 1), f"{base}/users", f"{base}/progress").awaitTermination()
    assert_same(read_users(spark, f"{base}/users"), duck(data_dir("sf0.001")), USERS_TABLE_SQL)


def test_silence_alerts_keep_what_was_known_before_and_run_without_python(spark, tmp_path):
    base, at = str(tmp_path), lambda minutes: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    schema = "ride_id string, rider_id string, driver_id string, ride_status string, request_time timestamp, ingested_at timestamp, log_offset long, log_partition int"

    def land(*events):  # made-up events: ride, status, minutes of request and landing
        rows = [(r, "u", "d", s, at(q), at(t), t, 0) for r, s, q, t in events]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/ride_events.parquet")
        alerts = silent_ride_alerts(landed_table(spark, base, "ride_events"))
        assert "Python" not in (plan := alerts._jdf.queryExecution().analyzed().toString()) and "TransformWithState" not in plan
        write_alerts(alerts, f"{base}/alerts", f"{base}/progress").awaitTermination()
        return sorted((r.ride_id, r.silent_since, r.ride_status) for r in spark.read.schema(ALERT_SCHEMA).parquet(f"{base}/alerts").collect())

    # b's second event lands after exactly an hour, and c's current one is not the last to land
    first = land(("a", "Booked", 0, 0), ("b", "Booked", 0, 0), ("b", "In Progress", 1, 60), ("c", "Completed", 9, 1), ("c", "Booked", 2, 2),
                 ("clock", "Completed", 120, 120))
    naive = lambda minutes: at(minutes).replace(tzinfo=None)  # as Spark returns it in UTC
    assert first == [("a", naive(0), "Booked")]
    # an older event of a finished ride raises no alert, a newer one does
    second = land(("c", "Booked", 3, 130), ("a", "In Progress", 5, 131), ("clock", "Completed", 400, 400))
    assert second == [("a", naive(0), "Booked"), ("a", naive(131), "In Progress"), ("b", naive(60), "In Progress")]

"""Dimension histories and late corrections against SQL, on given and on small odd tables."""

import datetime as dt
import os
import random

import duckdb
import pytest

from kestrel.plans.dimensions import dimension_history, enrichment_corrections, write_history
from kestrel.plans.dimensions_sql import DIMENSION_HISTORY_SQL, ENRICHMENT_CORRECTIONS_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir

START = dt.datetime(2025, 3, 1)
RIDES = "ride_id string, rider_id string, driver_id string, request_time timestamp, log_partition int, log_offset long, ingested_at timestamp"
UPDATES = "{0} string, payload struct<name:string,{1}:string,last_updated_at:timestamp>, log_partition int, log_offset long, log_time timestamp"


@pytest.fixture(scope="module")
def shuffled_logs(spark, tmp_path_factory):
    """Invented logs of few keys whose versions land in any order, hours apart, with deletes and ties."""
    draw, base = random.Random(4), str(tmp_path_factory.mktemp("logs"))
    at = lambda: START + dt.timedelta(minutes=draw.randint(0, 600))

    def updates(n, key):
        rows = []
        for k in range(n):
            changed = draw.choice([None, at(), at(), at()])
            payload = None if draw.random() < 0.15 else (draw.choice([None, "a", "b", "c"]), draw.choice(["x", "y"]), changed)
            rows.append((f"{key}{draw.randint(0, 2)}", payload, k % 2, k // 2, at()))
        return rows + rows[:5]

    rides = [(f"{k}", draw.choice([None, "r0", "r1", "r9"]), draw.choice(["d0", "d1"]), at(), k % 3, k // 3, at()) for k in range(300)]
    spark.createDataFrame(rides + rides[:9], RIDES).write.parquet(f"{base}/ride_events.parquet")
    for table, key, attribute in (("rider_updates", "rider_id", "membership_status"), ("driver_updates", "driver_id", "vehicle_type")):
        spark.createDataFrame(updates(40, key[0]), UPDATES.format(key, attribute)).coalesce(1).write.parquet(f"{base}/{table}.parquet")
    return base


def duck_over(base):
    con = duckdb.connect()
    for table in os.listdir(base):
        con.execute(f"CREATE VIEW {table.split('.')[0]} AS SELECT * FROM read_parquet('{base}/{table}/*.parquet')")
    return con


@pytest.mark.parametrize("job, sql", [(dimension_history, DIMENSION_HISTORY_SQL), (enrichment_corrections, ENRICHMENT_CORRECTIONS_SQL)],
                         ids=["history", "corrections"])
def test_jobs_match_their_sql(spark, shuffled_logs, job, sql):
    assert_same(job(spark, data_dir("sf0.01")), duck(data_dir("sf0.01")), sql, "given")
    assert_same(job(spark, shuffled_logs), duck_over(shuffled_logs), sql, "shuffled")


def test_history_is_written_by_dimension(spark, tmp_path):
    history = dimension_history(spark, data_dir("sf0.001"))
    write_history(history, str(tmp_path / "history"))
    assert spark.read.parquet(str(tmp_path / "history" / "dimension=rider")).count() == history.where("dimension = 'rider'").count()

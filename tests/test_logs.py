"""Producer-file ingest, message decoding and log jobs against their DuckDB statements."""

import json
import os

import pytest

from kestrel.plans import logs, logs_sql
from kestrel.sources import producer, producer_sql
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    (producer.producer_quarantine, producer_sql.PRODUCER_QUARANTINE_SQL),
    (producer.ride_message_rejects, producer_sql.RIDE_MESSAGE_REJECTS_SQL),
    (producer.ingest_producer_lines, producer_sql.INGEST_PRODUCER_LINES_SQL),
    (producer.decode_ride_messages, producer_sql.DECODE_RIDE_MESSAGES_SQL),
    (producer.decode_dimension_changelog, producer_sql.DECODE_DIMENSION_CHANGELOG_SQL),
    (logs.rider_changelog_view, logs_sql.RIDER_CHANGELOG_VIEW_SQL),
    (logs.driver_changelog_view, logs_sql.DRIVER_CHANGELOG_VIEW_SQL),
    (logs.ride_event_watermark, logs_sql.RIDE_EVENT_WATERMARK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf, query, sql):
    base = data_dir(sf)
    if not os.path.isdir(base):
        pytest.skip(f"no {sf} tables")
    assert_same(query(spark, base), duck(base), sql, query.__name__)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_encoded_messages_parse_alike(spark, sf):
    base = data_dir(sf)
    if not os.path.isdir(base):
        pytest.skip(f"no {sf} tables")

    def parsed(rows):
        return sorted((r[0], r[1], json.dumps(json.loads(r[2]), sort_keys=True),
                       json.dumps(json.loads(r[3]), sort_keys=True)) for r in rows)

    got = parsed(spark_rows(logs.encode_enriched_changelog(spark, base)))
    want = parsed(duck_rows(duck(base), logs_sql.ENCODE_ENRICHED_CHANGELOG_SQL))
    assert got == want


def test_changelog_rules(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from kestrel.operators.changelog import changelog_view
    from kestrel.operators.ordered import time_bucket

    t = dt.datetime(2025, 3, 1)
    rows = [("a", t + dt.timedelta(days=i), v) for i, v in enumerate(["x", "x", None, None, "y", "z"])]
    rows.append(("b", t, None))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v string")
    img = F.when(F.col("v").isNotNull(), F.struct("v"))
    out = changelog_view(df, key="k", order=["ts"], bucket=time_bucket("ts", 86400), image=img)
    got = sorted((r.k, r.change_seq, r.op, r.image.v if r.image else None) for r in out.collect())
    assert got == [("a", 1, "+I", "x"), ("a", 2, "-D", "x"), ("a", 3, "+I", "y"),
                   ("a", 4, "-U", "y"), ("a", 5, "+U", "z")]

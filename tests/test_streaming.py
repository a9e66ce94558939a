"""Stream forms agree with the batch forms, also across a stop and restart."""

import datetime as dt
import os

from kestrel.plans import lines


def _words(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, source string, arrival_time timestamp, line string")


def _land(spark, df_rows, schema, folder):
    spark.createDataFrame(df_rows, schema).coalesce(1).write.parquet(folder)


def test_enrichment_stream_releases_when_an_input_is_idle(spark, tmp_path):
    from kestrel.streaming.enrichment import (DRIVER_SCHEMA, RIDE_SCHEMA, RIDER_SCHEMA, EnrichmentJob,
                                              last_batch_id, start_enrichment_stream)

    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

    def ts(s):
        return t0 + dt.timedelta(seconds=s)

    def ride(i, s):
        return (f"r{i}", "u1", "d1", "L1", 10.0, "Booked", None, None, None, None, ts(s), 0, i, ts(s + 1))

    locations = spark.createDataFrame([("L1", "Town", "Land")], "location_id string, city string, country string")
    results = {}
    for idle in (dt.timedelta(seconds=1), None):
        root = tmp_path / ("idle" if idle else "strict")
        # Made-up logs: drivers land once at the start, then fall silent.
        _land(spark, [ride(0, 10)], RIDE_SCHEMA, str(root / "rides" / "f0"))
        _land(spark, [ride(1, 100), ride(2, 200)], RIDE_SCHEMA, str(root / "rides" / "f1"))
        # The second message lands again, after its release.
        _land(spark, [ride(3, 300), ride(1, 100)], RIDE_SCHEMA, str(root / "rides" / "f2"))
        _land(spark, [("u1", ("Ann", "member", ts(0)), 0, 0, ts(1))], RIDER_SCHEMA, str(root / "riders" / "f0"))
        _land(spark, [("u1", ("Ann", "member", ts(250)), 0, 1, ts(251))], RIDER_SCHEMA, str(root / "riders" / "f1"))
        _land(spark, [("u1", ("Ann", "member", ts(400)), 0, 2, ts(401))], RIDER_SCHEMA, str(root / "riders" / "f2"))
        _land(spark, [("d1", ("Bo", "SUV", ts(5)), 0, 0, ts(6))], DRIVER_SCHEMA, str(root / "drivers" / "f0"))
        job = EnrichmentJob(spark, str(root / "state"), locations, idle_timeout=idle)
        q = start_enrichment_stream(job, str(root / "rides" / "*"), str(root / "riders" / "*"),
                                    str(root / "drivers" / "*"), str(root / "ckpt"))
        q.awaitTermination()
        job.finish(last_batch_id(q))
        results[idle is not None] = {r.ride_id: (r.released_batch, r.driver_name, r.city)
                                     for r in job.output().collect()}
    # With the idle timeout, rides flow while drivers are silent; without it they wait
    # for the end of the input.  Either way every ride comes out once, enriched.
    assert results[True] == {"r0": (1, "Bo", "Town"), "r1": (1, "Bo", "Town"),
                             "r2": (1, "Bo", "Town"), "r3": (2, "Bo", "Town")}
    assert {k: v[0] for k, v in results[False].items()} == {"r0": 3, "r1": 3, "r2": 3, "r3": 3}


def test_windowed_count_stream_equals_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    from kestrel.streaming.windows import windowed_counts, write_append

    t = dt.datetime(2025, 3, 1)
    # Made-up word lines over a minute, then a far-future line to close every window.
    rows = [(i, "words", t + dt.timedelta(seconds=3 * i), w)
            for i, w in enumerate(["a", "b", "a", " a", "a", "", "b", "b", "a", "c"] * 2)]
    rows.append((99, "words", t + dt.timedelta(days=1), "end"))
    landing = tmp_path / "in"
    for n in range(3):
        _words(spark, rows[n * 7:(n + 1) * 7]).coalesce(1).write.parquet(str(landing / f"f{n}"))
    schema = "line_id bigint, source string, arrival_time timestamp, line string"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing / "*"))
    q = write_append(windowed_counts(stream, time="arrival_time", keys=["line"], size="10 seconds"),
                     str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).select("window_start", "line", "count")
    batch = (_words(spark, rows).groupBy(F.window("arrival_time", "10 seconds").start.alias("window_start"), "line")
             .agg(F.count(F.lit(1)).alias("count")).where(F.col("line") != "end"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_serving_ingest_upserts_and_replays(spark, tmp_path):
    from kestrel.plans import rides
    from kestrel.streaming.serving import compact, serving_table, start_serving_ingest
    from tests.conftest import data_dir

    enriched = rides.enrich_rides(spark, data_dir("odd"))
    landing = tmp_path / "enriched"
    halves = enriched.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(str(landing / "f0"))
    root, ck = str(tmp_path / "serving"), str(tmp_path / "ck")
    start_serving_ingest(spark, str(landing / "*"), root, ck).awaitTermination()
    compact(spark, root, 1)
    halves[1].write.parquet(str(landing / "f1"))
    start_serving_ingest(spark, str(landing / "*"), root, ck).awaitTermination()
    table = serving_table(spark, root)
    want = rides.serve_rides_latest(spark, data_dir("odd"))
    from pyspark.sql import functions as F

    # Ties in request_time are broken by arrival in the stream and by ingest time in
    # the batch form, so rides whose newest request_time repeats are compared by key only.
    assert table.count() == want.count()
    assert table.select("ride_id").exceptAll(want.select("ride_id")).count() == 0
    top = enriched.dropDuplicates(["log_partition", "log_offset"]).groupBy("ride_id", "request_time").count()
    newest = top.groupBy("ride_id").agg(F.max_by("count", "request_time").alias("n"))
    clear = newest.where("n = 1").select("ride_id")
    cols = [c for c in table.columns]
    a = table.join(clear, "ride_id", "left_semi").select(*cols)
    b = want.join(clear, "ride_id", "left_semi").select(*cols)
    assert a.count() > 0.9 * table.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_running_aggregate_stream_equals_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    from kestrel.operators.ordered import time_bucket
    from kestrel.plans import lines
    from kestrel.streaming.keyed import RunningAggregateStream, run_keyed_stream
    from tests.conftest import data_dir

    base = data_dir("odd")
    src = spark.read.parquet(f"{base}/stream_lines.parquet").where("source = 'produced'")
    landing = tmp_path / "in"
    bounds = src.agg(F.min("arrival_time"), F.max("arrival_time")).first()
    step = (bounds[1] - bounds[0]) / 3
    for i in range(3):
        lo, hi = bounds[0] + step * i, bounds[0] + step * (i + 1)
        part = src.where((F.col("arrival_time") >= lo) & ((F.col("arrival_time") < hi) if i < 2 else F.lit(True)))
        part.write.parquet(str(landing / f"f{i}"))
    stream = (spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(str(landing / "*")))
    measures = {"running_min": ("min", F.col("value")), "running_max": ("max", F.col("value")),
                "running_sum": ("sum", F.col("value"))}
    job = RunningAggregateStream(spark, str(tmp_path / "state"), by=["key"], order=lines.ARRIVAL,
                                 bucket=time_bucket("arrival_time", 3600), measures=measures)
    run_keyed_stream(job, lines.key_values(stream), str(tmp_path / "ck")).awaitTermination()
    got = job.output().select("line_id", "key", "value", "running_min", "running_max", "running_sum")
    want = lines.running_min(spark, base)
    g = sorted(map(tuple, got.collect()))
    w = sorted(map(tuple, want.collect()))
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:5] == b[:5] and abs(a[5] - b[5]) < 1e-6


def test_first_seen_stream_equals_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    from kestrel.functions.text import field, split_dropping_trailing_empty
    from kestrel.plans import lines
    from kestrel.streaming.keyed import FirstSeenStream, run_keyed_stream
    from tests.conftest import data_dir

    base = data_dir("odd")
    src = spark.read.parquet(f"{base}/stream_lines.parquet").where("source = 'signups'")
    landing = tmp_path / "in"
    t_mid = src.agg(F.percentile_approx(F.unix_micros("arrival_time"), 0.5)).first()[0]
    src.where(F.unix_micros("arrival_time") < t_mid).write.parquet(str(landing / "f0"))
    src.where(F.unix_micros("arrival_time") >= t_mid).write.parquet(str(landing / "f1"))
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(str(landing / "*"))
    p = split_dropping_trailing_empty(F.col("line"), ", ")
    rows = stream.select("arrival_time", "line_id", field(p, 2).alias("ts_key"), field(p, 0).alias("course"),
                         F.size(p).alias("_n")).where("_n >= 3").drop("_n")
    job = FirstSeenStream(spark, str(tmp_path / "state"), key="ts_key", order=lines.ARRIVAL)
    run_keyed_stream(job, rows, str(tmp_path / "ck")).awaitTermination()
    got = sorted(map(tuple, job.output().select("ts_key", "line_id", "course").collect()))
    want = sorted(map(tuple, lines.first_seen_dedup(spark, base).collect()))
    assert got == want

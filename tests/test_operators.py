"""Operators against brute-force Python versions on small generated rows, with tiny
buckets so that carries across buckets, empty buckets and busy keys all occur."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.geo import great_circle_m, within_radius
from kestrel.operators.asof import asof_join
from kestrel.operators.latest import latest_by_key
from kestrel.operators.ordered import int_bucket, previous_value, running_aggregates

T0 = dt.datetime(2025, 3, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", None])
facts_st = st.lists(st.tuples(keys, st.integers(0, 40)), min_size=1, max_size=25)
versions_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(0, 3),
                                 st.sampled_from(["x", "y", None])), max_size=15)


def brute_asof(facts, versions):
    out = []
    for i, (k, t) in enumerate(facts):
        best = None
        for (vk, vt, off, val) in versions:
            if vk == k and k is not None and vt <= t and (best is None or (vt, off) > best[0]):
                best = ((vt, off), val)
        out.append((i, best[1] if best else None))
    return sorted(out)


@SETTINGS
@given(facts=facts_st, versions=versions_st)
def test_asof_join_matches_brute_force(spark, facts, versions):
    # Versions at equal (time, offset) must agree, as copies of one message do.
    seen = {}
    versions = [v for v in versions if seen.setdefault((v[0], v[1], v[2]), v) == v]
    f = spark.createDataFrame([(i, k, T0 + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(facts)],
                              "id int, k string, ts timestamp")
    # Each fact also lands twice, to exercise dropping copies.
    f2 = f.unionAll(f)
    v = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=t), o, val) for k, t, o, val in versions],
                              "k string, vts timestamp, off int, val string")
    for seconds in (1, 7):
        out = asof_join(f2, v, fact_key="k", fact_time="ts", version_key="k", version_time="vts",
                        version_tiebreak=["off"], values=["val"], fact_tiebreak=["id"],
                        drop_fact_copies=True, bucket_seconds=seconds)
        got = sorted((r.id, r.val) for r in out.collect())
        assert got == brute_asof(facts, versions)


rows_st = st.lists(st.tuples(st.sampled_from(["p", "q", None]), st.integers(-5, 5)), min_size=1, max_size=30)


@SETTINGS
@given(rows=rows_st)
def test_running_aggregates_match_brute_force(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")
    want = []
    for i, (k, _) in enumerate(rows):
        vals = [v for (kk, v) in rows[: i + 1] if kk == k]
        want.append((i, sum(vals), len(vals), min(vals), max(vals)))
    for width in (1, 4):
        out = running_aggregates(df, by=["k"], order=["seq"], bucket=int_bucket("seq", width),
                                 measures={"s": ("sum", F.col("v")), "n": ("count", F.col("v")),
                                           "lo": ("min", F.col("v")), "hi": ("max", F.col("v"))})
        excl = running_aggregates(df, by=[], order=["seq"], bucket=int_bucket("seq", 3),
                                  measures={"hi": ("max", F.col("v"))}, inclusive=False)
        got = sorted((r.seq, r.s, r.n, r.lo, r.hi) for r in out.collect())
        assert got == want
        got_x = sorted((r.seq, r.hi) for r in excl.collect())
        assert got_x == [(i, max(v for _, v in rows[:i]) if i else None) for i in range(len(rows))]


@SETTINGS
@given(rows=rows_st)
def test_previous_value_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")
    want = []
    for i, (k, _) in enumerate(rows):
        earlier = [v for (kk, v) in rows[:i] if kk == k]
        want.append((i, earlier[-1] if earlier else None))
    for width in (1, 3):
        out = previous_value(df, by=["k"], order=["seq"], bucket=int_bucket("seq", width), value=F.col("v"), out="prev")
        got = sorted((r.seq, r.prev) for r in out.collect())
        assert got == want


def test_latest_by_key_takes_the_whole_row(spark):
    df = spark.createDataFrame([("a", 1, 5, "old"), ("a", 2, 1, None), ("a", 2, 0, "tie-loser"),
                                ("b", None, 9, "null-time"), ("b", 0, 0, "zero")],
                               "k string, t int, o int, v string")
    got = sorted(tuple(r) for r in latest_by_key(df, ["k"], [F.col("t"), F.col("o")]).collect())
    assert got == [("a", 2, 1, None), ("b", 0, 0, "zero")]


def test_radius_filter_across_antimeridian_and_pole(spark):
    pts = [(179.9995, 10.0), (-179.9995, 10.0), (0.0, 89.9995), (180.0, 89.9995), (10.0, 10.0)]
    df = spark.createDataFrame(pts, "lng double, lat double")
    near_dateline = df.where(within_radius("lng", "lat", 180.0, 10.0, 1000.0)).count()
    near_pole = df.where(within_radius("lng", "lat", 90.0, 90.0, 1000.0)).count()
    assert near_dateline == 2 and near_pole == 2
    d = df.select(great_circle_m(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("d")).first().d
    assert math.isclose(d, 2 * math.pi * 6371008.8 / 360, rel_tol=1e-9)


times_st = st.lists(st.tuples(st.sampled_from(["u", "v", None]), st.integers(0, 60)), min_size=1, max_size=30)


@SETTINGS
@given(rows=times_st)
def test_gap_sessions_match_brute_force(spark, rows):
    from kestrel.operators.sessions import gap_sessions

    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=t)) for k, t in rows], "k string, ts timestamp")
    out = gap_sessions(df, key="k", time="ts", gap_seconds=3, bucket_seconds=5)
    got = sorted(((r.k or ""), (r.session_start - T0).seconds, (r.session_last - T0).seconds, r["count"])
                 for r in out.collect())
    want = []
    for k in {k for k, _ in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last <= 3:
                last, n = t, n + 1
            else:
                want.append((k or "", start, last, n))
                start = last = t
                n = 1
        want.append((k or "", start, last, n))
    assert got == sorted(want)

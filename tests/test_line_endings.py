"""Text jobs keep to their patterns up to the very last character; rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.text import decimal_or_null, integer_or_null, split_dropping_trailing_empty
from kestrel.plans.batch import apply_partner_load, load_location_table
from kestrel.plans.lines import late_signups, signup_event_times
from kestrel.session import scratch_path
from kestrel.sources.producer import producer_records


def test_a_carriage_return_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("5\r",), ("5",), ("5\n",), ("5\u0085",)], "x string")
    found = rows.select(integer_or_null("x"), decimal_or_null("x")).collect()
    assert [tuple(r) for r in found] == [(None, None), (5, 5.0), (None, None), (None, None)]


def test_only_separators_at_the_end_are_dropped(spark):
    rows = spark.createDataFrame([("n,5,\r",), ("n,5,,",)], "x string")
    assert [r[0] for r in rows.select(split_dropping_trailing_empty("x", ",")).collect()] == [["n", "5", "\r"], ["n", "5"]]


def test_one_carriage_return_is_removed_from_producer_lines(spark):
    rows = spark.createDataFrame([(1, "users", "f", 1, "  \r\r"), (2, "users", "f", 2, "  \r")],
                                 "line_id long, topic string, file_name string, line_no int, line string")
    assert [r.line_id for r in producer_records(rows).collect()] == [1]


def test_the_smallest_epoch_is_dropped(spark):
    now = dt.datetime(2025, 3, 1)
    rows = spark.createDataFrame([(1, now, "c, x, -9223372036854775808"), (2, now, "c, x, 5")],
                                 "line_id long, arrival_time timestamp, line string")
    assert [r.line_id for r in signup_event_times(rows).collect()] == [2]


def test_an_old_partner_load_changes_nothing(spark):
    columns = "load_id long, row_no int, partner_id long, name string, status boolean"
    one = spark.createDataFrame([(1, 1, 7, "old", True), (1, 2, 8, "only", True)], columns)
    two = spark.createDataFrame([(2, 1, 7, "new", False)], columns)
    table = spark.createDataFrame([], "partner_id long, name string, status boolean, last_load_id long")
    for load in (one, two, one):
        table = apply_partner_load(table, load)
    assert {tuple(r) for r in table.collect()} == {(7, "new", False, 2), (8, "only", True, 1)}


def test_a_location_table_of_any_size_loads(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("location_id"), F.lit("it's \\ here").alias("city"),
                                      F.lit(None).cast("string").alias("country"))
    table = load_location_table(spark, rows, "many_locations", scratch_path(spark, "locations"))
    assert table.where("city = \"it's \\\\ here\" AND country IS NULL").count() == 20_000


def test_signup_times_at_the_ends_of_the_range(spark):
    """Invented times that a timestamp, its window's start or its window's end can just hold, or not."""
    times = [-9223372036855, -9223372036853, -9223372036850, 9223372036854, 9223372036855]
    rows = spark.createDataFrame([(k, dt.datetime(2025, 3, 1), f"c, US, {t}") for k, t in enumerate(times)],
                                 "line_id long, arrival_time timestamp, line string")
    found = late_signups(rows).orderBy("line_id").select("line_id", "start", "is_late").collect()
    assert [tuple(r) for r in found] == [(2, -9223372036850, False), (3, 9223372036850, False)]

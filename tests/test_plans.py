"""Plan checks for every batch job: no Python UDFs, no Cartesian or nested-loop joins,
filters and column pruning reach the scans, and a window without a partition key only
ever runs over an aggregate (a table bounded by buckets or groups, not by rows)."""

import re

import pytest

from kestrel.plans import batch, calendar, dimensions, graph, lines, logs, replay, rides
from kestrel.sources import producer
from tests.conftest import data_dir

JOBS = [
    rides.enrich_rides, rides.enrich_rides_matched, rides.serve_rides_latest, rides.completed_rides,
    rides.rides_by_status, rides.total_revenue, rides.cancelled_rides, rides.rides_by_membership,
    rides.city_rides_revenue, rides.average_fare, rides.revenue_near_point, rides.driver_totals,
    rides.rides_by_vehicle, rides.dashboard_all_time, rides.fill_serving_defaults, rides.hourly_city_kpis,
    rides.top_drivers_by_revenue, rides.driver_daily_activity,
    producer.ingest_producer_lines, producer.decode_ride_messages, producer.decode_dimension_changelog,
    producer.producer_quarantine, producer.ride_message_rejects,
    logs.rider_changelog_view, logs.driver_changelog_view, logs.ride_event_watermark, logs.encode_enriched_changelog,
    batch.api_user_load, batch.category_sales_report, batch.top_categories, batch.quote_export, batch.most_frequent_ratings,
    batch.upsert_partners, batch.partner_count_gate, batch.partner_point_lookup, batch.partner_snapshot,
    batch.total_followers, batch.step_to_multiple, batch.append_report_serial,
    calendar.holiday_anti_join, calendar.calendar_filter, calendar.business_day_bucket,
    lines.specialties_export, lines.non_numeric_lines, lines.normalize_text_lines, lines.route_lines,
    lines.word_count, lines.parse_signups, lines.running_tag_count, lines.running_min, lines.connect_map,
    lines.window_cogroup_ratio, lines.running_average, lines.group_average, lines.union_sum_product,
    lines.window_join_sum_product, lines.graph_counts, lines.flush_total, lines.flush_distinct,
    lines.flush_word_counts, lines.global_tumbling_count, lines.sliding_country_count,
    lines.session_country_count, lines.tumbling_word_count, lines.count_window_histogram,
    lines.event_time_signup_windows, lines.late_signup_drop, lines.first_seen_dedup,
    lines.post_location_windows, lines.dropped_late_signups, lines.signup_rejects_table,
    dimensions.dimension_history, dimensions.enrichment_corrections, replay.kpi_history, replay.driver_busy_time,
    replay.city_demand_forecast, graph.vertex_separation,
]

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "FlatMapGroupsInPandas", "MapInPandas"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_window_inputs(plan: str):
    """For each window with an empty partition key, the operators below it up to the
    first aggregate, top-k, or scan."""
    lines_ = plan.splitlines()
    found = []
    for i, line in enumerate(lines_):
        if re.search(r"\bWindow \[.*\], \[\], \[", line):
            chain = []
            for below in lines_[i + 1:]:
                op = below.strip(" :+-").split(" ")[0]
                chain.append(op)
                if op in ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject",
                          "FileScan", "Scan", "LocalTableScan"):
                    break
            found.append(chain)
    return found


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    plan = executed_plan(job(spark, data_dir("sf0.001")))
    for op in BANNED:
        assert op not in plan, f"{job.__name__} uses {op}"
    for chain in unpartitioned_window_inputs(plan):
        assert chain[-1] in ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject"), \
            f"{job.__name__}: unpartitioned window over {chain}"


def test_kpi_scans_are_pruned_and_filtered(spark):
    plan = executed_plan(rides.completed_rides(spark, data_dir("sf0.001")))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "ride_events" in ln]
    assert scans
    for s in scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", s).group(1)
        assert "start_lat" not in columns and "rider_id" not in columns, s


def test_source_filter_reaches_the_scan(spark):
    plan = executed_plan(lines.word_count(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,notes)" in plan

"""Text-line jobs against their DuckDB statements."""

import os

import pytest

from kestrel.plans import lines, lines_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (lines.dropped_late_signups, lines_sql.DROPPED_LATE_SIGNUPS_SQL),
    (lines.signup_rejects_table, lines_sql.SIGNUP_REJECTS_SQL),
    (lines.specialties_export, lines_sql.SPECIALTIES_EXPORT_SQL),
    (lines.non_numeric_lines, lines_sql.NON_NUMERIC_LINES_SQL),
    (lines.normalize_text_lines, lines_sql.NORMALIZE_TEXT_LINES_SQL),
    (lines.route_lines, lines_sql.ROUTE_LINES_SQL),
    (lines.word_count, lines_sql.WORD_COUNT_SQL),
    (lines.parse_signups, lines_sql.PARSE_SIGNUPS_SQL),
    (lines.running_tag_count, lines_sql.RUNNING_TAG_COUNT_SQL),
    (lines.running_min, lines_sql.RUNNING_MIN_SQL),
    (lines.connect_map, lines_sql.CONNECT_MAP_SQL),
    (lines.window_cogroup_ratio, lines_sql.WINDOW_COGROUP_RATIO_SQL),
    (lines.running_average, lines_sql.RUNNING_AVERAGE_SQL),
    (lines.group_average, lines_sql.GROUP_AVERAGE_SQL),
    (lines.union_sum_product, lines_sql.UNION_SUM_PRODUCT_SQL),
    (lines.window_join_sum_product, lines_sql.WINDOW_JOIN_SUM_PRODUCT_SQL),
    (lines.graph_counts, lines_sql.GRAPH_COUNTS_SQL),
    (lines.flush_total, lines_sql.FLUSH_TOTAL_SQL),
    (lines.flush_distinct, lines_sql.FLUSH_DISTINCT_SQL),
    (lines.flush_word_counts, lines_sql.FLUSH_WORD_COUNTS_SQL),
    (lines.global_tumbling_count, lines_sql.GLOBAL_TUMBLING_COUNT_SQL),
    (lines.sliding_country_count, lines_sql.SLIDING_COUNTRY_COUNT_SQL),
    (lines.session_country_count, lines_sql.SESSION_COUNTRY_COUNT_SQL),
    (lines.tumbling_word_count, lines_sql.TUMBLING_WORD_COUNT_SQL),
    (lines.count_window_histogram, lines_sql.COUNT_WINDOW_HISTOGRAM_SQL),
    (lines.event_time_signup_windows, lines_sql.EVENT_TIME_SIGNUP_WINDOWS_SQL),
    (lines.late_signup_drop, lines_sql.LATE_SIGNUP_DROP_SQL),
    (lines.first_seen_dedup, lines_sql.FIRST_SEEN_DEDUP_SQL),
    (lines.post_location_windows, lines_sql.POST_LOCATION_WINDOWS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf, query, sql):
    base = data_dir(sf)
    if not os.path.isdir(base):
        pytest.skip(f"no {sf} tables")
    assert_same(query(spark, base), duck(base), sql, query.__name__)

"""DuckDB SQL stating what the batch ETL and calendar jobs return, used to test them."""

from kestrel.plans import batch, calendar

API_USER_LOAD_SQL = """
WITH v AS (SELECT response_id, body FROM api_responses
           WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0),
f AS (SELECT response_id,
             json_extract_string(body, '$.results[0].name.first') AS first_name,
             json_extract_string(body, '$.results[0].name.last') AS last_name,
             json_extract_string(body, '$.results[0].location.country') AS country,
             json_extract_string(body, '$.results[0].login.username') AS username,
             json_extract_string(body, '$.results[0].login.password') AS password,
             json_extract_string(body, '$.results[0].email') AS email
      FROM v)
SELECT * FROM f
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND country IS NOT NULL
  AND username IS NOT NULL AND password IS NOT NULL AND email IS NOT NULL"""

CATEGORY_SALES_SQL = """
SELECT category, coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(price * quantity), 0.0) AS total
FROM retail_rows WHERE category IS NOT NULL GROUP BY category"""

TOP_CATEGORIES_SQL = """
WITH s AS (SELECT category, coalesce(sum(quantity), 0)::BIGINT AS quantity,
                  coalesce(sum(price * quantity), 0.0) AS total
           FROM retail_rows WHERE category IS NOT NULL GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY total DESC, category) AS INTEGER) AS rank, category, quantity, total
FROM s QUALIFY rank <= 20"""

QUOTE_EXPORT_SQL = "SELECT symbol, price, prev_close FROM stock_snapshots"

MOST_FREQUENT_RATINGS_SQL = """
WITH l AS (UNPIVOT stock_snapshots ON strong_buy, buy, sell, strong_sell INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS occurrences FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, value) AS INTEGER) AS rank,
       CAST(value AS INTEGER) AS value, occurrences
FROM c QUALIFY rank <= 2"""

FINAL_PARTNERS_CTE = """
fp AS (SELECT partner_id, name, status, load_id AS last_load_id FROM partner_loads
       QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY loaded_at DESC, load_id DESC, row_no DESC) = 1)"""

UPSERT_PARTNERS_SQL = "WITH" + FINAL_PARTNERS_CTE + "\nSELECT * FROM fp"

PARTNER_COUNT_GATE_SQL = "WITH" + FINAL_PARTNERS_CTE + """
SELECT count(*) FILTER (WHERE status) AS active_partners,
       CASE WHEN count(*) FILTER (WHERE status) > 0 THEN 'process' ELSE 'notify' END AS branch FROM fp"""

PARTNER_POINT_LOOKUP_SQL = "WITH" + FINAL_PARTNERS_CTE + f"""
SELECT partner_id, name, status FROM fp WHERE partner_id = {batch.LOOKUP_PARTNER_ID}"""

PARTNER_SNAPSHOT_SQL = f"""
WITH fp AS (SELECT partner_id, name, status FROM partner_loads
            WHERE loaded_at < TIMESTAMPTZ '{batch.SNAPSHOT_RUN_DATE.isoformat()} 00:00:00+00' + INTERVAL 1 DAY
            QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY loaded_at DESC, load_id DESC, row_no DESC) = 1)
SELECT DATE '{batch.SNAPSHOT_RUN_DATE.isoformat()}' AS snapshot_date, partner_id, name, status FROM fp"""

TOTAL_FOLLOWERS_SQL = """
WITH u AS (SELECT * FROM profile_updates
           QUALIFY row_number() OVER (PARTITION BY user_id
                   ORDER BY last_updated_at DESC NULLS LAST, log_time DESC, log_partition DESC, log_offset DESC) = 1)
SELECT count(*) AS users, sum(followers)::BIGINT AS total_followers FROM u"""

STEP_TO_MULTIPLE_SQL = """
SELECT DISTINCT log_partition, log_offset, followers,
       (followers - ((followers % 4) + 4) % 4)::BIGINT AS value, (((followers % 4) + 4) % 4)::INTEGER AS steps
FROM profile_updates WHERE followers IS NOT NULL"""

APPEND_REPORT_SERIAL_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, log_time, user_id FROM profile_updates)
SELECT row_number() OVER (ORDER BY log_time, log_partition, log_offset)::BIGINT AS sn,
       CAST(timezone('UTC', log_time) AS DATE) AS report_date, user_id
FROM r"""

LOCATION_TABLE_LOAD_SQL = "SELECT location_id, city, country FROM locations"

_HOLIDAYS = ", ".join(f"DATE '{d.isoformat()}'" for d in calendar.HOLIDAYS)
_WEEKDAYS = ", ".join(f"'{d}'" for d in calendar.WEEKDAYS)

_EVENTS = "(SELECT DISTINCT log_partition, log_offset, request_time FROM ride_events)"

HOLIDAY_ANTI_JOIN_SQL = f"""
SELECT log_partition, log_offset, CAST(timezone('UTC', request_time) AS DATE) AS day,
       CASE WHEN CAST(timezone('UTC', request_time) AS DATE) IN ({_HOLIDAYS}) THEN 'stop' ELSE 'process' END AS route
FROM {_EVENTS}"""

CALENDAR_FILTER_SQL = f"""
WITH e AS (SELECT log_partition, log_offset, timezone('UTC', request_time) AS t FROM {_EVENTS}),
l AS (SELECT log_partition, log_offset, dayname(t) AS day_name,
             CAST(t AS TIME) BETWEEN TIME '{calendar.FROM_TIME.isoformat()}' AND TIME '{calendar.TO_TIME.isoformat()}' AS in_hours
      FROM e)
SELECT log_partition, log_offset, day_name, in_hours, day_name IN ({_WEEKDAYS}) AND in_hours AS selected FROM l"""

BUSINESS_DAY_BUCKET_SQL = f"""
WITH d AS (SELECT CAST(timezone('UTC', request_time) AS DATE) AS day, count(*) AS n FROM {_EVENTS} GROUP BY 1),
cal AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2000-01-01', DATE '2100-01-01', INTERVAL 1 DAY) t(x)),
open AS (SELECT day FROM cal WHERE isodow(day) <= 5 AND day NOT IN ({_HOLIDAYS})),
b AS (SELECT (SELECT min(o.day) FROM open o WHERE o.day >= d.day) AS business_day, n FROM d)
SELECT business_day, timezone('UTC', CAST(business_day AS TIMESTAMP)) AS interval_start,
       timezone('UTC', CAST(business_day AS TIMESTAMP) + INTERVAL 1 DAY) AS interval_end, sum(n)::BIGINT AS events
FROM b GROUP BY business_day"""

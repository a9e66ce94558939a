"""What the streams have written once all input is read, in DuckDB SQL."""

USERS_TABLE_SQL = """
SELECT user_id, name, followers, last_updated_at FROM profile_updates QUALIFY row_number() OVER (
  PARTITION BY user_id ORDER BY last_updated_at DESC NULLS LAST, log_time DESC, log_partition DESC, log_offset DESC) = 1
"""

SILENT_RIDES_SQL = """
WITH events AS (SELECT DISTINCT ride_id, rider_id, driver_id, ride_status, request_time, ingested_at, log_offset, log_partition FROM ride_events),
landed AS (
  SELECT *, lead(ingested_at, 1, (SELECT max(ingested_at) FROM events)) OVER (PARTITION BY ride_id ORDER BY ingested_at) AS next FROM events),
silences AS (SELECT DISTINCT ride_id, ingested_at AS silent_since FROM landed WHERE next > ingested_at + INTERVAL 1 HOUR),
current AS (
  SELECT ride_id, silent_since, arg_max({'r': rider_id, 'd': driver_id, 's': ride_status}, (request_time, ingested_at, log_offset, log_partition)) AS e
  FROM silences JOIN events USING (ride_id) WHERE ingested_at <= silent_since GROUP BY ALL)
SELECT ride_id, silent_since, e.r, e.d, e.s FROM current WHERE e.s IN ('Booked', 'In Progress')
"""

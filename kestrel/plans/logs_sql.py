"""DuckDB SQL stating what the log jobs return, used to test them."""

from kestrel.plans.rides_sql import ENRICHED_EVENTS_CTE

RIDE_EVENT_WATERMARK_SQL = """
WITH ev AS (SELECT DISTINCT log_partition, log_offset, ride_id, request_time FROM ride_events),
w AS (SELECT *, max(request_time) OVER (PARTITION BY log_partition ORDER BY log_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS watermark
      FROM ev)
SELECT log_partition, log_offset, ride_id, request_time, watermark,
       coalesce(request_time < watermark, false) AS is_late
FROM w"""

def _changelog_sql(table: str, key: str, fields: list[str]) -> str:
    """The changelog of a dimension upsert log: lag of the image per key in log order,
    then one, two or no rows per record, numbered per key."""
    cols = ", ".join(f"img.{f} AS {f}" for f in fields)
    return f"""
WITH r AS (SELECT DISTINCT * FROM {table}),
p AS (SELECT {key}, log_time, log_partition, log_offset, payload AS cur,
             lag(payload) OVER (PARTITION BY {key} ORDER BY log_time, log_partition, log_offset) AS prev
      FROM r),
e AS (
  SELECT {key}, log_time, log_partition, log_offset, 1 AS sub, '+I' AS op, cur AS img
  FROM p WHERE cur IS NOT NULL AND prev IS NULL
  UNION ALL SELECT {key}, log_time, log_partition, log_offset, 1, '-U', prev
  FROM p WHERE cur IS NOT NULL AND prev IS NOT NULL AND cur IS DISTINCT FROM prev
  UNION ALL SELECT {key}, log_time, log_partition, log_offset, 2, '+U', cur
  FROM p WHERE cur IS NOT NULL AND prev IS NOT NULL AND cur IS DISTINCT FROM prev
  UNION ALL SELECT {key}, log_time, log_partition, log_offset, 1, '-D', prev
  FROM p WHERE cur IS NULL AND prev IS NOT NULL)
SELECT {key},
       CAST(row_number() OVER (PARTITION BY {key} ORDER BY log_time, log_partition, log_offset, sub) AS INTEGER) AS change_seq,
       op, {cols}
FROM e"""


RIDER_CHANGELOG_VIEW_SQL = _changelog_sql("rider_updates", "rider_id",
                                          ["name", "membership_status", "last_updated_at"])

DRIVER_CHANGELOG_VIEW_SQL = _changelog_sql("driver_updates", "driver_id",
                                           ["name", "vehicle_type", "last_updated_at"])

ENCODE_ENRICHED_CHANGELOG_SQL = "WITH" + ENRICHED_EVENTS_CTE + """
SELECT log_partition, log_offset, json_object('ride_id', ride_id)::VARCHAR AS msg_key,
       json_object('rider_id', rider_id, 'rider_name', rider_name, 'driver_id', driver_id,
                   'driver_name', driver_name, 'vehicle_type', vehicle_type, 'ride_id', ride_id,
                   'amount', amount,
                   'request_time', strftime(timezone('UTC', request_time), '%Y-%m-%d %H:%M:%S.%g') || 'Z',
                   'membership_status', membership_status, 'city', city, 'country', country,
                   'ride_status', ride_status, 'start_lat', start_lat, 'start_lng', start_lng,
                   'dest_lat', dest_lat, 'dest_lng', dest_lng)::VARCHAR AS msg_value
FROM enriched"""

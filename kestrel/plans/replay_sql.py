"""Past tiles and busy time in DuckDB SQL, written from their definitions."""

KPI_HISTORY_SQL = """
WITH events AS (SELECT DISTINCT * FROM ride_events),
span AS (SELECT to_timestamp(ceil(epoch_us(min(ingested_at)) / 3.6e9) * 3600) AS a,
                to_timestamp(ceil(epoch_us(max(ingested_at)) / 3.6e9) * 3600) AS b FROM events),
ticks AS (SELECT unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS tick FROM span),
current AS (
  SELECT tick, ride_id, arg_max({'s': ride_status, 'a': amount, 't': request_time}, (request_time, ingested_at, log_offset, log_partition)) AS e
  FROM ticks JOIN events ON ingested_at <= tick GROUP BY ALL),
counted AS (SELECT tick, e.s AS status, e.a AS amount FROM current WHERE e.t > tick - INTERVAL 1 HOUR)
SELECT tick, count(*) FILTER (WHERE status = 'Completed'), count(*) FILTER (WHERE status = 'Cancelled'),
  count(*) FILTER (WHERE status <> 'Cancelled'), sum(amount) FILTER (WHERE status <> 'Cancelled'),
  avg(amount) FILTER (WHERE status <> 'Cancelled')
FROM ticks LEFT JOIN counted USING (tick) GROUP BY tick
"""

DRIVER_BUSY_TIME_SQL = """
WITH starts AS (
  SELECT ride_id, request_time AS a, driver_id FROM ride_events WHERE ride_status = 'In Progress'
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY request_time, log_offset DESC, log_partition DESC) = 1),
trips AS (
  SELECT ride_id, s.driver_id, a, min(e.request_time) AS b FROM starts s JOIN ride_events e USING (ride_id)
  WHERE e.ride_status IN ('Completed', 'Cancelled') AND e.request_time > a AND s.driver_id IS NOT NULL GROUP BY ALL),
days AS (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day FROM trips),
parts AS (SELECT day, driver_id, epoch_us(greatest(a, day)) AS a, epoch_us(least(b, day + INTERVAL 1 DAY)) AS b FROM days WHERE day < b),
marks AS (SELECT day, driver_id, a AS t, 1 AS step FROM parts UNION ALL SELECT day, driver_id, b, -1 FROM parts),
changes AS (SELECT day, driver_id, t, sum(step) AS step FROM marks GROUP BY ALL),
open AS (SELECT *, sum(step) OVER w AS trips, lead(t) OVER w - t AS length FROM changes
         WINDOW w AS (PARTITION BY day, driver_id ORDER BY t)),
busy AS (SELECT day, driver_id, sum(length) FILTER (WHERE trips > 0) / 1e6 AS busy FROM open GROUP BY ALL)
SELECT day::DATE, driver_id, count(*), sum(b - a) / 1e6, any_value(busy) FROM parts JOIN busy USING (day, driver_id) GROUP BY day, driver_id
"""

"""The dimension jobs in DuckDB SQL, written from their definitions."""

DIMENSION_HISTORY_SQL = """
WITH records AS (
  SELECT DISTINCT 'rider' AS dimension, rider_id AS entity_id, payload IS NULL AS deleted, payload.name AS name,
         payload.membership_status AS attribute, log_partition, log_offset,
         CASE WHEN payload IS NULL THEN log_time ELSE payload.last_updated_at END AS valid_from
  FROM rider_updates
  UNION ALL
  SELECT DISTINCT 'driver', driver_id, payload IS NULL, payload.name, payload.vehicle_type, log_partition, log_offset,
         CASE WHEN payload IS NULL THEN log_time ELSE payload.last_updated_at END
  FROM driver_updates),
remaining AS (
  SELECT * FROM records WHERE valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dimension, entity_id, valid_from ORDER BY log_offset DESC, log_partition DESC) = 1),
periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY dimension, entity_id ORDER BY valid_from) AS valid_to FROM remaining)
SELECT dimension, entity_id, valid_from, valid_to, name, attribute, log_partition, log_offset FROM periods WHERE NOT deleted
"""

_VERSION = """
  SELECT e.log_partition, e.log_offset, arg_max({{'name': v.name, 'attribute': v.attribute}}, (v.at, v.log_offset, v.log_partition)) AS found
  FROM events e JOIN {side} v ON e.{side}_id = v.id AND v.at <= e.request_time {known} GROUP BY ALL"""

ENRICHMENT_CORRECTIONS_SQL = """
WITH events AS (SELECT DISTINCT log_partition, log_offset, ride_id, rider_id, driver_id, request_time, ingested_at FROM ride_events),
rider AS (SELECT DISTINCT rider_id AS id, CASE WHEN payload IS NULL THEN log_time ELSE payload.last_updated_at END AS at,
  payload.name AS name, payload.membership_status AS attribute, log_partition, log_offset, log_time FROM rider_updates),
driver AS (SELECT DISTINCT driver_id AS id, CASE WHEN payload IS NULL THEN log_time ELSE payload.last_updated_at END AS at,
  payload.name AS name, payload.vehicle_type AS attribute, log_partition, log_offset, log_time FROM driver_updates),
""" + ",".join(f"{when}_{side} AS ({_VERSION.format(side=side, known=known)})" for side in ("rider", "driver")
               for when, known in (("old", "AND v.log_time <= e.ingested_at"), ("new", ""))) + """
SELECT log_partition, log_offset, ride_id, a.found.name AS old_rider_name, b.found.name AS new_rider_name,
  a.found.attribute AS old_membership_status, b.found.attribute AS new_membership_status, c.found.name AS old_driver_name,
  d.found.name AS new_driver_name, c.found.attribute AS old_vehicle_type, d.found.attribute AS new_vehicle_type
FROM events LEFT JOIN old_rider a USING (log_partition, log_offset) LEFT JOIN new_rider b USING (log_partition, log_offset)
LEFT JOIN old_driver c USING (log_partition, log_offset) LEFT JOIN new_driver d USING (log_partition, log_offset)
WHERE a.found.name IS DISTINCT FROM b.found.name OR a.found.attribute IS DISTINCT FROM b.found.attribute
  OR c.found.name IS DISTINCT FROM d.found.name OR c.found.attribute IS DISTINCT FROM d.found.attribute
"""

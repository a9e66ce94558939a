"""DuckDB SQL stating what the ride queries return, used to test them.

The tables are views under their own names.  Enrichment here uses ``ASOF LEFT JOIN``
on every event and picks the latest enriched row per ride afterwards, a different
route from the Spark plan.  Days and hours are taken in UTC explicitly.
"""

from kestrel.plans import rides

_VERSIONS = """
{name} AS (
  SELECT {key} AS k, vts, payload.name AS {name_col}, payload.{attr} AS {attr}
  FROM (SELECT *, CASE WHEN payload IS NULL THEN log_time ELSE payload.last_updated_at END AS vts
        FROM (SELECT DISTINCT * FROM {table}))
  WHERE vts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {key}, vts ORDER BY log_offset DESC, log_partition DESC) = 1)"""

ENRICHED_EVENTS_CTE = ("""
ev AS (SELECT DISTINCT * FROM ride_events),""" + _VERSIONS.format(
    name="dv", key="driver_id", name_col="driver_name", attr="vehicle_type", table="driver_updates") + "," +
    _VERSIONS.format(name="rv", key="rider_id", name_col="rider_name", attr="membership_status",
                     table="rider_updates") + """,
enriched AS (
  SELECT ev.log_partition, ev.log_offset, ev.rider_id, rv.rider_name, ev.driver_id, dv.driver_name,
         dv.vehicle_type, ev.ride_id, ev.amount, ev.request_time, rv.membership_status, l.city,
         l.country, ev.ride_status, ev.start_lat, ev.start_lng, ev.dest_lat, ev.dest_lng, ev.ingested_at
  FROM ev
  ASOF LEFT JOIN dv ON ev.driver_id = dv.k AND ev.request_time >= dv.vts
  ASOF LEFT JOIN rv ON ev.rider_id = rv.k AND ev.request_time >= rv.vts
  LEFT JOIN locations l ON ev.location_id = l.location_id)""")

SERVING_CTE = ENRICHED_EVENTS_CTE + """,
serving AS (
  SELECT ride_id, rider_id, rider_name, driver_id, driver_name, vehicle_type, amount, request_time,
         membership_status, city, country, ride_status, start_lat, start_lng, dest_lat, dest_lng,
         CASE WHEN start_lng IS NULL OR start_lat IS NULL THEN NULL
              ELSE {'lng': start_lng, 'lat': start_lat} END AS location_start,
         CASE WHEN dest_lng IS NULL OR dest_lat IS NULL THEN NULL
              ELSE {'lng': dest_lng, 'lat': dest_lat} END AS location_dest
  FROM enriched
  QUALIFY row_number() OVER (PARTITION BY ride_id
          ORDER BY request_time DESC, ingested_at DESC, log_offset DESC, log_partition DESC) = 1),
recent AS (
  SELECT * FROM serving
  WHERE request_time > (SELECT max(request_time) FROM ride_events) - INTERVAL 1 HOUR),
live AS (SELECT * FROM serving WHERE ride_status IS NOT NULL AND ride_status <> 'Cancelled'),
recent_live AS (SELECT * FROM recent WHERE ride_status IS NOT NULL AND ride_status <> 'Cancelled')"""

ENRICH_RIDES_SQL = "WITH" + ENRICHED_EVENTS_CTE + """
SELECT * EXCLUDE (ingested_at) FROM enriched"""

ENRICH_RIDES_MATCHED_SQL = """
WITH ev AS (SELECT DISTINCT * FROM ride_events),
r AS (SELECT DISTINCT * FROM rider_updates WHERE payload IS NOT NULL AND payload.name IS NOT NULL),
d AS (SELECT DISTINCT * FROM driver_updates WHERE payload IS NOT NULL AND payload.name IS NOT NULL)
SELECT ev.log_partition, ev.log_offset, r.log_partition AS rider_log_partition,
       r.log_offset AS rider_log_offset, d.log_partition AS driver_log_partition,
       d.log_offset AS driver_log_offset, ev.rider_id, r.payload.name AS rider_name, ev.driver_id,
       d.payload.name AS driver_name, d.payload.vehicle_type AS vehicle_type, ev.ride_id, ev.amount,
       ev.request_time, r.payload.membership_status AS membership_status, l.city, l.country,
       ev.ride_status, ev.start_lat, ev.start_lng, ev.dest_lat, ev.dest_lng
FROM ev JOIN r ON ev.rider_id = r.rider_id JOIN d ON ev.driver_id = d.driver_id
LEFT JOIN locations l ON ev.location_id = l.location_id"""

SERVE_RIDES_LATEST_SQL = "WITH" + SERVING_CTE + "\nSELECT * FROM serving"

COMPLETED_RIDES_SQL = "WITH" + SERVING_CTE + """
SELECT count(*) FILTER (WHERE ride_status = 'Completed') AS completed_rides FROM recent"""

CANCELLED_RIDES_SQL = "WITH" + SERVING_CTE + """
SELECT count(*) FILTER (WHERE ride_status = 'Cancelled') AS cancelled_rides FROM recent"""

RIDES_BY_STATUS_SQL = "WITH" + SERVING_CTE + """
SELECT ride_status, count(*) AS rides FROM recent GROUP BY ride_status"""

TOTAL_REVENUE_SQL = "WITH" + SERVING_CTE + """
SELECT sum(amount) AS revenue FROM recent_live"""

RIDES_BY_MEMBERSHIP_SQL = "WITH" + SERVING_CTE + """
SELECT membership_status, count(*) AS rides FROM recent_live GROUP BY membership_status"""

CITY_RIDES_REVENUE_SQL = "WITH" + SERVING_CTE + """
SELECT city, count(*) AS rides, sum(amount) AS revenue FROM recent_live GROUP BY city"""

AVERAGE_FARE_SQL = "WITH" + SERVING_CTE + """
SELECT avg(amount) AS average_fare FROM recent_live"""

REVENUE_NEAR_POINT_SQL = "WITH" + SERVING_CTE + f"""
SELECT sum(amount) AS revenue, count(*) AS rides FROM live
WHERE location_dest IS NOT NULL
  AND 2 * 6371008.8 * asin(least(1.0, sqrt(
        pow(sin(radians(dest_lat - {rides.NEAR_POINT_LAT}) / 2), 2)
      + cos(radians({rides.NEAR_POINT_LAT})) * cos(radians(dest_lat))
        * pow(sin(radians(dest_lng - {rides.NEAR_POINT_LNG}) / 2), 2)))) < {rides.NEAR_POINT_RADIUS_M}"""

DRIVER_TOTALS_SQL = "WITH" + SERVING_CTE + f"""
SELECT '{rides.DRIVER_OF_INTEREST}' AS driver_id, count(*) AS completed_rides, sum(amount) AS revenue
FROM serving WHERE driver_id = '{rides.DRIVER_OF_INTEREST}' AND ride_status = 'Completed'"""

RIDES_BY_VEHICLE_SQL = "WITH" + SERVING_CTE + """
SELECT vehicle_type, count(*) AS rides FROM recent GROUP BY vehicle_type"""

DASHBOARD_ALL_TIME_SQL = "WITH" + SERVING_CTE + """
SELECT 'rides' AS tile, NULL::VARCHAR AS label, count(*)::DOUBLE AS value FROM serving
UNION ALL SELECT 'city', city, count(*)::DOUBLE FROM live GROUP BY city
UNION ALL SELECT 'ride_status', ride_status, count(*)::DOUBLE FROM serving GROUP BY ride_status
UNION ALL SELECT 'vehicle_type', vehicle_type, count(*)::DOUBLE FROM serving GROUP BY vehicle_type
UNION ALL SELECT 'membership_status', membership_status, count(*)::DOUBLE FROM live GROUP BY membership_status
UNION ALL SELECT 'revenue', NULL, sum(amount) FROM live
UNION ALL SELECT 'average_fare', NULL, avg(amount) FROM live"""

FILL_SERVING_DEFAULTS_SQL = "WITH" + SERVING_CTE + """
SELECT coalesce(ride_id, 'null') AS ride_id, coalesce(rider_id, 'null') AS rider_id,
       coalesce(rider_name, 'null') AS rider_name, coalesce(driver_id, 'null') AS driver_id,
       coalesce(driver_name, 'null') AS driver_name, coalesce(vehicle_type, 'null') AS vehicle_type,
       coalesce(amount, 0.0) AS amount, request_time,
       coalesce(membership_status, 'null') AS membership_status, coalesce(city, 'null') AS city,
       coalesce(country, 'null') AS country, coalesce(ride_status, 'null') AS ride_status,
       coalesce(start_lat, '-inf'::DOUBLE) AS start_lat, coalesce(start_lng, '-inf'::DOUBLE) AS start_lng,
       coalesce(dest_lat, '-inf'::DOUBLE) AS dest_lat, coalesce(dest_lng, '-inf'::DOUBLE) AS dest_lng
FROM serving"""

HOURLY_CITY_KPIS_SQL = "WITH" + SERVING_CTE + """
SELECT city, timezone('UTC', date_trunc('hour', timezone('UTC', request_time))) AS window_start,
       count(*) AS rides, sum(amount) AS revenue
FROM live GROUP BY ALL"""

TOP_DRIVERS_BY_REVENUE_SQL = "WITH" + SERVING_CTE + """,
daily AS (
  SELECT CAST(timezone('UTC', request_time) AS DATE) AS day, driver_id,
         count(*) AS completed_rides, sum(amount) AS revenue
  FROM serving WHERE ride_status = 'Completed' AND driver_id IS NOT NULL GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC NULLS LAST, driver_id) AS INTEGER) AS rank,
       driver_id, completed_rides, revenue
FROM daily QUALIFY rank <= 10"""

DRIVER_DAILY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT log_partition, log_offset, driver_id, ride_id, ride_status, request_time
           FROM ride_events WHERE driver_id IS NOT NULL)
SELECT CAST(timezone('UTC', request_time) AS DATE) AS day, driver_id, count(*) AS events,
       count(DISTINCT ride_id) AS rides,
       count(DISTINCT ride_id) FILTER (WHERE ride_status = 'Completed') AS completed_rides
FROM e GROUP BY ALL"""

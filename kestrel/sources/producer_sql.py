"""DuckDB SQL stating what the producer-file jobs return, used to test them."""

PRODUCER_RECORDS_CTE = r"""
pl AS (SELECT line_id, topic, file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM producer_lines),
rec AS (
  SELECT line_id, topic, file_name, line_no, line,
         CASE WHEN topic IN ('rides', 'riders', 'drivers') AND strpos(line, '@@@') > 0
              THEN substr(line, 1, strpos(line, '@@@') - 1) END AS msg_key,
         CASE WHEN topic NOT IN ('rides', 'riders', 'drivers') THEN line
              WHEN strpos(line, '@@@') > 0 THEN substr(line, strpos(line, '@@@') + 3) END AS msg_value,
         CASE WHEN topic IN ('rides', 'riders', 'drivers') AND strpos(line, '@@@') = 0
              THEN 'rejected' ELSE 'ok' END AS status
  FROM pl
  WHERE NOT regexp_matches(line, '^[ \t]*$') AND NOT starts_with(line, '#'))"""

INGEST_PRODUCER_LINES_SQL = "WITH" + PRODUCER_RECORDS_CTE + """
SELECT line_id, topic, msg_key, msg_value, status FROM rec"""

PRODUCER_QUARANTINE_SQL = "WITH" + PRODUCER_RECORDS_CTE + """
SELECT line_id, topic, file_name, line_no, line FROM rec WHERE status = 'rejected'"""

DECODE_RIDE_MESSAGES_SQL = "WITH" + PRODUCER_RECORDS_CTE + r""",
r AS (SELECT line_id, msg_value AS j FROM rec WHERE topic = 'rides' AND status = 'ok'),
v AS (SELECT line_id, j FROM r WHERE json_valid(j) AND json_type(j) = 'OBJECT'),
typed AS (
  SELECT *, list_bool_and([coalesce(json_type(j, '$.' || f), 'NULL')
                           IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')
                           FOR f IN ['amount', 'start_lat', 'start_lng', 'dest_lat', 'dest_lng']]) AS ok
  FROM v)
SELECT line_id,
       json_extract_string(j, '$.ride_id') AS ride_id, json_extract_string(j, '$.rider_id') AS rider_id,
       json_extract_string(j, '$.driver_id') AS driver_id,
       json_extract_string(j, '$.location_id') AS location_id,
       CAST(json_extract(j, '$.amount') AS DOUBLE) AS amount,
       json_extract_string(j, '$.ride_status') AS ride_status,
       CAST(json_extract(j, '$.start_lat') AS DOUBLE) AS start_lat,
       CAST(json_extract(j, '$.start_lng') AS DOUBLE) AS start_lng,
       CAST(json_extract(j, '$.dest_lat') AS DOUBLE) AS dest_lat,
       CAST(json_extract(j, '$.dest_lng') AS DOUBLE) AS dest_lng
FROM typed WHERE ok"""

DECODE_DIMENSION_CHANGELOG_SQL = "WITH" + PRODUCER_RECORDS_CTE + r""",
d AS (SELECT line_id, topic, msg_key AS k, msg_value AS j,
             CASE WHEN topic = 'riders' THEN '$.rider_id' ELSE '$.driver_id' END AS kp,
             CASE WHEN topic = 'riders' THEN '$.membership_status' ELSE '$.vehicle_type' END AS ap
      FROM rec WHERE topic IN ('riders', 'drivers') AND status = 'ok'),
k AS (SELECT *, trim(j, ' ') = 'null' AS is_delete FROM d
      WHERE json_valid(k) AND json_type(k) = 'OBJECT' AND json_type(k, kp) = 'VARCHAR'),
v AS (SELECT *, CASE WHEN NOT is_delete AND json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM k),
t AS (SELECT *, json_type(o, '$.last_updated_at') AS tt,
             try_strptime(json_extract_string(o, '$.last_updated_at'), '%Y-%m-%d %H:%M:%S') AS ts
      FROM v)
SELECT line_id, topic, json_extract_string(k, kp) AS entity_id,
       json_extract_string(o, '$.name') AS name, json_extract_string(o, ap) AS attribute,
       timezone('UTC', ts) AS last_updated_at, is_delete
FROM t
WHERE is_delete OR (o IS NOT NULL AND (coalesce(tt, 'NULL') = 'NULL' OR (tt = 'VARCHAR' AND ts IS NOT NULL)))"""

RIDE_MESSAGE_REJECTS_SQL = "WITH" + PRODUCER_RECORDS_CTE + r""",
r AS (SELECT line_id, msg_value AS j FROM rec WHERE topic = 'rides' AND status = 'ok'),
t AS (SELECT line_id, j,
             CASE WHEN NOT json_valid(j) THEN 'not valid JSON'
                  WHEN json_type(j) <> 'OBJECT' THEN 'not a JSON object'
                  WHEN NOT list_bool_and([coalesce(json_type(j, '$.' || f), 'NULL')
                           IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')
                           FOR f IN ['amount', 'start_lat', 'start_lng', 'dest_lat', 'dest_lng']])
                  THEN 'non-numeric value in a number field' END AS reject_reason
      FROM r)
SELECT line_id, j AS msg_value, reject_reason FROM t WHERE reject_reason IS NOT NULL"""

"""DuckDB SQL stating what the text-line jobs return, used to test them.

``_trim`` removes characters with code point <= 32 from both ends, ``_dec`` tests for a
decimal number and ``_jsplit`` splits dropping trailing empty fields."""

from kestrel.functions.text import DECIMAL_PATTERN


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _dec(x: str) -> str:
    return f"regexp_full_match({x}, '{DECIMAL_PATTERN}')"


def _int(x: str, t: str = "BIGINT") -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS {t}) IS NOT NULL)"


def _jsplit(x: str, sep: str) -> str:
    return f"string_split(regexp_replace({x}, '({sep})+$', ''), '{sep}')"


def _src(name: str) -> str:
    return f"(SELECT * FROM stream_lines WHERE source = '{name}')"


def _win(t: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({t}) // {seconds * 1_000_000}) * {seconds})"


SPECIALTIES_EXPORT_SQL = f"""
WITH s AS (SELECT line_id, line, strpos(line, ' ') AS pos FROM {_src('specialties')}),
h AS (SELECT line_id, CASE WHEN pos > 0 THEN substr(line, 1, pos - 1) ELSE line END AS head,
             CASE WHEN pos > 0 THEN substr(line, pos + 1) ELSE '' END AS rest FROM s)
SELECT line_id, head, rest, head || rest AS out_line FROM h"""

NON_NUMERIC_LINES_SQL = f"""
SELECT line_id, line FROM {_src('notes')}
WHERE NOT regexp_full_match({_trim('line')}, '[+-]?(NaN|Infinity)|{DECIMAL_PATTERN}') AND length(line) > 3"""

NORMALIZE_TEXT_LINES_SQL = f"""
SELECT line_id, lower({_trim('line')}) AS text FROM {_src('notes')}
WHERE NOT regexp_full_match({_trim('line')}, '[+-]?(NaN|Infinity)|{DECIMAL_PATTERN}') AND length(line) > 3"""

ROUTE_LINES_SQL = f"""
SELECT line_id, CASE WHEN starts_with(line, 'a') THEN 'Awords' ELSE 'Others' END AS route FROM {_src('notes')}"""

WORD_COUNT_SQL = f"""
WITH w AS (SELECT lower(unnest(regexp_extract_all(line, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM {_src('notes')})
SELECT word, count(*) AS count FROM w GROUP BY word"""

PARSE_SIGNUPS_SQL = f"""
WITH s AS (SELECT line_id, {_jsplit('line', ',')} AS f FROM {_src('signups')}),
o AS (SELECT line_id, f, len(f) = 3 AND {_int(_trim('f[3]'))} AS ok FROM s)
SELECT line_id, CASE WHEN ok THEN {_trim('f[1]')} END AS course, CASE WHEN ok THEN {_trim('f[2]')} END AS country,
       CASE WHEN ok THEN CAST({_trim('f[3]')} AS BIGINT) END AS epoch_s,
       CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status
FROM o"""

RUNNING_TAG_COUNT_SQL = f"""
WITH s AS (SELECT line_id, arrival_time, string_split(line, ',')[2] AS fld FROM {_src('specialties')}
           WHERE strpos(line, ',') > 0),
p AS (SELECT line_id, arrival_time,
             list_filter(list_transform(string_split(fld, chr(9)), lambda x: {_trim('x')}), lambda x: x <> '') AS tags FROM s),
u AS (SELECT line_id, arrival_time, unnest(tags) AS tag, unnest(range(1, len(tags) + 1)) AS position FROM p)
SELECT line_id, position::INTEGER AS position, tag,
       count(*) OVER (PARTITION BY tag ORDER BY arrival_time, line_id, position ROWS UNBOUNDED PRECEDING) AS running_count
FROM u"""

_KV = """
(SELECT line_id, arrival_time, source, {k} AS key, CAST({v} AS DOUBLE) AS value
 FROM (SELECT *, string_split(line, ' ') AS p FROM stream_lines WHERE source IN ({srcs}))
 WHERE {ok})"""


def _kv(*sources: str) -> str:
    return _KV.format(k=_trim("p[1]"), v=_trim("p[2]"), ok=_dec(_trim("p[2]")),
                      srcs=", ".join(f"'{s}'" for s in sources))


RUNNING_MIN_SQL = f"""
SELECT line_id, key, value,
       min(value) OVER w AS running_min, max(value) OVER w AS running_max, sum(value) OVER w AS running_sum
FROM {_kv('produced')} WINDOW w AS (PARTITION BY key ORDER BY arrival_time, line_id ROWS UNBOUNDED PRECEDING)"""

CONNECT_MAP_SQL = f"SELECT line_id, source, key, value FROM {_kv('hours', 'produced')}"

WINDOW_COGROUP_RATIO_SQL = f"""
WITH g AS (SELECT {_win('arrival_time', 30)} AS window_start, key,
                  coalesce(sum(value) FILTER (WHERE source = 'hours'), 0.0) AS hours,
                  coalesce(sum(value) FILTER (WHERE source = 'produced'), 0.0) AS produced
           FROM {_kv('hours', 'produced')} GROUP BY ALL)
SELECT window_start, key, hours, produced, CASE WHEN hours <> 0 THEN produced / hours END AS ratio FROM g"""

_COURSES = f"""
(SELECT line_id, arrival_time, {_trim('f[3]')} AS category, CAST({_trim('f[2]')} AS DOUBLE) AS length
 FROM (SELECT *, {_jsplit('line', ',')} AS f FROM {_src('courses')})
 WHERE len(f) >= 3 AND {_dec(_trim('f[2]'))})"""

RUNNING_AVERAGE_SQL = f"""
SELECT line_id, category, length,
       avg(length) OVER (PARTITION BY category ORDER BY arrival_time, line_id ROWS UNBOUNDED PRECEDING) AS running_average
FROM {_COURSES}"""

GROUP_AVERAGE_SQL = f"""
SELECT category, count(*) AS courses, avg(length) AS average_length FROM {_COURSES} GROUP BY category"""

_NUMBERS = f"""
(SELECT line_id, arrival_time, line,
        list_reduce(list_prepend(0.0, list_transform(p, lambda x: CAST(x AS DOUBLE))), lambda a, x: a + x) AS s,
        list_reduce(list_prepend(1.0, list_transform(p, lambda x: CAST(x AS DOUBLE))), lambda a, x: a * x) AS pr
 FROM (SELECT *, string_split(line, ' ') AS p FROM {_src('numbers')})
 WHERE list_bool_and(list_transform(p, lambda x: {_dec('x')})))"""

UNION_SUM_PRODUCT_SQL = f"""
SELECT line_id, 'Sum' AS label, line, s AS value FROM {_NUMBERS}
UNION ALL SELECT line_id, 'Product', line, pr FROM {_NUMBERS}"""

WINDOW_JOIN_SUM_PRODUCT_SQL = f"""
WITH n AS (SELECT {_win('arrival_time', 30)} AS ws, line, s, pr FROM {_NUMBERS})
SELECT a.ws AS window_start, a.line, a.s AS sum, b.pr AS product
FROM n a JOIN n b ON a.ws = b.ws AND a.line = b.line"""

GRAPH_COUNTS_SQL = f"""
WITH v AS (SELECT string_split(line, '|') AS f FROM {_src('vertices')}),
e AS (SELECT string_split(line, ',') AS f FROM {_src('edges')}),
vv AS (SELECT len(f) = 3 AND {_int('f[1]')} AND {_int('f[3]', 'INTEGER')} AS ok, TRY_CAST(f[1] AS BIGINT) AS id FROM v),
ee AS (SELECT len(f) = 3 AND {_int('f[1]')} AND {_int('f[2]')} AND {_int('f[3]', 'INTEGER')} AS ok FROM e)
SELECT (SELECT count(*) FILTER (WHERE ok) FROM vv) AS vertex_rows,
       (SELECT count(DISTINCT id) FILTER (WHERE ok) FROM vv) AS distinct_vertex_ids,
       (SELECT count(*) FILTER (WHERE ok) FROM ee) AS edge_rows,
       (SELECT count(*) FILTER (WHERE NOT ok) FROM vv) + (SELECT count(*) FILTER (WHERE NOT ok) FROM ee) AS invalid_lines"""

_SEGMENTS = f"""
WITH w AS (SELECT line_id, arrival_time, lower({_trim('line')}) AS word FROM {_src('words')}),
s AS (SELECT *, word = 'print' AS is_marker,
             sum(CASE WHEN word = 'print' THEN 1 ELSE 0 END)
               OVER (ORDER BY arrival_time, line_id ROWS UNBOUNDED PRECEDING) AS m FROM w),
seg AS (SELECT *, CASE WHEN is_marker THEN m ELSE m + 1 END AS segment FROM s),
mk AS (SELECT line_id AS marker_line_id, segment FROM seg WHERE is_marker),
wd AS (SELECT * FROM seg WHERE NOT is_marker)"""

FLUSH_TOTAL_SQL = _SEGMENTS + """
SELECT marker_line_id, count(wd.line_id) AS words FROM mk LEFT JOIN wd USING (segment) GROUP BY marker_line_id"""

FLUSH_DISTINCT_SQL = _SEGMENTS + """,
f AS (SELECT segment, word, arrival_time, line_id FROM wd
      QUALIFY row_number() OVER (PARTITION BY segment, word ORDER BY arrival_time, line_id) = 1),
l AS (SELECT segment, list(word ORDER BY arrival_time, line_id) AS words FROM f GROUP BY segment)
SELECT marker_line_id, coalesce(words, []::VARCHAR[]) AS words FROM mk LEFT JOIN l USING (segment)"""

FLUSH_WORD_COUNTS_SQL = _SEGMENTS + """,
c AS (SELECT segment, word, count(*) AS n FROM wd GROUP BY ALL),
m AS (SELECT segment, map_from_entries(list(struct_pack(k := word, v := n))) AS counts FROM c GROUP BY segment)
SELECT marker_line_id, coalesce(counts, MAP {}::MAP(VARCHAR, BIGINT)) AS counts FROM mk LEFT JOIN m USING (segment)"""

_SIGNUP_COUNTRIES = f"""
(SELECT line_id, arrival_time, {_trim("string_split(line, ',')[1]")} AS course,
        {_trim("string_split(line, ',')[2]")} AS country
 FROM {_src('signups')} WHERE strpos(line, ',') > 0)"""

GLOBAL_TUMBLING_COUNT_SQL = f"""
SELECT {_win('arrival_time', 10)} AS window_start, first(country ORDER BY arrival_time, line_id) AS country,
       count(*) AS count
FROM {_SIGNUP_COUNTRIES} GROUP BY 1"""

SLIDING_COUNTRY_COUNT_SQL = f"""
WITH s AS (SELECT country, epoch_us(arrival_time) // 10000000 AS b FROM {_SIGNUP_COUNTRIES}),
x AS (SELECT country, b - unnest(range(0, 3)) AS start_b FROM s)
SELECT to_timestamp(start_b * 10) AS window_start, to_timestamp(start_b * 10 + 30) AS window_end, country,
       count(*) AS count
FROM x GROUP BY ALL"""

SESSION_COUNTRY_COUNT_SQL = f"""
WITH s AS (SELECT country, arrival_time,
                  CASE WHEN arrival_time - lag(arrival_time) OVER (PARTITION BY country ORDER BY arrival_time)
                            <= INTERVAL 10 SECOND THEN 0 ELSE 1 END AS new_session
           FROM {_SIGNUP_COUNTRIES}),
i AS (SELECT *, sum(new_session) OVER (PARTITION BY country ORDER BY arrival_time ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT country, min(arrival_time) AS session_start, max(arrival_time) + INTERVAL 10 SECOND AS session_end,
       count(*) AS count
FROM i GROUP BY country, sid"""

TUMBLING_WORD_COUNT_SQL = f"""
SELECT {_win('arrival_time', 10)} AS window_start, line, count(*) AS count FROM {_src('words')} GROUP BY ALL"""

COUNT_WINDOW_HISTOGRAM_SQL = f"""
WITH i AS (SELECT *, row_number() OVER (ORDER BY arrival_time, line_id) AS idx FROM {_SIGNUP_COUNTRIES}),
w AS (SELECT (idx - 1) // 5 + 1 AS window_no, course, country FROM i),
fw AS (SELECT window_no FROM w GROUP BY window_no HAVING count(*) = 5),
h AS (SELECT window_no, course, count(*) AS k FROM w WHERE country = 'US' GROUP BY ALL),
m AS (SELECT window_no, map_from_entries(list(struct_pack(k := course, v := k))) AS histogram FROM h GROUP BY window_no)
SELECT window_no::BIGINT AS window_no, coalesce(histogram, MAP {{}}::MAP(VARCHAR, BIGINT)) AS histogram
FROM fw LEFT JOIN m USING (window_no)"""

_EVENT_TIMES = f"""
(SELECT line_id, arrival_time, {_trim('f[2]')} AS country, to_timestamp(CAST({_trim('f[3]')} AS BIGINT)) AS et
 FROM (SELECT *, {_jsplit('line', ',')} AS f FROM {_src('signups')})
 WHERE len(f) >= 3 AND {_int(_trim('f[3]'))}
   AND abs(TRY_CAST({_trim('f[3]')} AS HUGEINT)) <= 9223372036854)"""

EVENT_TIME_SIGNUP_WINDOWS_SQL = f"""
SELECT {_win('et', 10)} AS window_start, country, count(*) AS count FROM {_EVENT_TIMES} GROUP BY ALL"""

LATE_SIGNUP_DROP_SQL = f"""
WITH w AS (SELECT *, max(et) OVER (ORDER BY arrival_time, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
                  {_win('et', 10)} AS ws
           FROM {_EVENT_TIMES})
SELECT ws AS window_start, country, count(*) AS count FROM w
WHERE NOT coalesce(wm >= ws + INTERVAL 10 SECOND, false) GROUP BY ALL"""

FIRST_SEEN_DEDUP_SQL = f"""
WITH p AS (SELECT line_id, arrival_time, {_jsplit('line', ', ')} AS f FROM {_src('signups')})
SELECT f[3] AS ts_key, line_id, f[1] AS course FROM p WHERE len(f) >= 3
QUALIFY row_number() OVER (PARTITION BY f[3] ORDER BY arrival_time, line_id) = 1"""

POST_LOCATION_WINDOWS_SQL = f"""
WITH p AS (SELECT arrival_time, line, json_type(line, '$.user.location') AS t FROM {_src('posts')}
           WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT {_win('arrival_time', 10)} AS window_start,
       CASE WHEN t = 'VARCHAR' THEN json_extract_string(line, '$.user.location')
            WHEN t IS NULL OR t = 'NULL' THEN 'unknown'
            ELSE CAST(json_extract(line, '$.user.location') AS VARCHAR) END AS location,
       count(*) AS count
FROM p GROUP BY ALL"""

SIGNUP_REJECTS_SQL = f"""
WITH s AS (SELECT line_id, line, {_jsplit('line', ',')} AS f FROM {_src('signups')})
SELECT line_id, line FROM s WHERE NOT (len(f) = 3 AND {_int(_trim('f[3]'))})"""

DROPPED_LATE_SIGNUPS_SQL = f"""
WITH w AS (SELECT *, max(et) OVER (ORDER BY arrival_time, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
                  {_win('et', 10)} AS ws
           FROM {_EVENT_TIMES})
SELECT count(*) FILTER (WHERE coalesce(wm >= ws + INTERVAL 10 SECOND, false)) AS dropped_rows FROM w"""

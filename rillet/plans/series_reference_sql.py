"""Reference SQL (DuckDB) for the series jobs, used by the tests.

Each constant states a job's result over views named like the input tables.
The shared common table expressions build the valid observations the same
way the jobs themselves define them.
"""

# Payload rows deduplicated, usable bodies, and one row per array element.
_ELEMENTS = r"""
p AS (SELECT DISTINCT * FROM payloads),
u AS (
  SELECT fetch_id, series_id, fetched_at, json_extract(body, '$.observations') AS arr
  FROM p
  WHERE (http_status IS NULL OR http_status BETWEEN 200 AND 299)
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.observations') = 'ARRAY'
),
li AS (SELECT fetch_id, series_id, fetched_at, json_extract(arr, '$[*]') AS items FROM u),
el AS (
  SELECT fetch_id, series_id, fetched_at,
         CAST(generate_subscripts(items, 1) - 1 AS BIGINT) AS position, unnest(items) AS item
  FROM li
),
elements AS (
  SELECT fetch_id, series_id, fetched_at, position,
         json_extract_string(item, '$.date') AS date_text,
         json_extract_string(item, '$.value') AS value_text
  FROM el
)"""

_VALID = _ELEMENTS + r""",
valid AS (
  SELECT fetch_id, series_id,
         CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) AS obs_date,
         TRY_CAST(value_text AS DOUBLE) AS value, fetched_at, position
  FROM elements
  WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(value_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(value_text AS DOUBLE))
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date
                                 ORDER BY fetched_at DESC, position DESC, fetch_id DESC) AS rn
    FROM valid) WHERE rn = 1
),
cat_latest AS (SELECT * FROM latest WHERE series_id IN (SELECT series_id FROM series_catalog))"""

PARSE_PAYLOADS_SQL = "WITH " + _ELEMENTS + """
SELECT fetch_id, series_id, fetched_at, position, date_text, value_text FROM elements
"""

CLEAN_OBSERVATIONS_SQL = "WITH " + _VALID + """
SELECT fetch_id, series_id, obs_date, value, fetched_at, position FROM valid
"""

LATEST_OBSERVATIONS_SQL = "WITH " + _VALID + """
SELECT fetch_id, series_id, obs_date, value, fetched_at, position FROM latest
"""

_REFRESHED = _VALID + """,
cand AS (
  SELECT series_id, obs_date, value, fetched_at, position, 0 AS src, NULL::BIGINT AS fetch_id
  FROM series_values
  UNION ALL
  SELECT series_id, obs_date, value, fetched_at, position, 1, fetch_id FROM valid
  WHERE series_id IN (SELECT series_id FROM series_catalog)
),
refreshed AS (
  SELECT series_id, obs_date, value, fetched_at, position FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date
                                 ORDER BY fetched_at DESC, position DESC, src DESC,
                                          fetch_id DESC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1
)"""

SERIES_REFRESH_SQL = "WITH " + _REFRESHED + """
SELECT * FROM refreshed
"""

SERIES_LATEST_VALUE_SQL = "WITH " + _REFRESHED + """
SELECT series_id, max(obs_date) AS obs_date, arg_max(value, obs_date) AS value,
       count(*) AS observations
FROM refreshed GROUP BY series_id
"""

SERIES_MERGE_SOURCE_WINS_SQL = "WITH " + _VALID + """
SELECT s.* FROM series_values s
WHERE NOT EXISTS (SELECT 1 FROM cat_latest c WHERE c.series_id = s.series_id AND c.obs_date = s.obs_date)
UNION ALL
SELECT series_id, obs_date, value, fetched_at, position FROM cat_latest
"""

REVISED_OBSERVATIONS_SQL = "WITH " + _VALID + """
SELECT s.series_id, s.obs_date, s.value AS old_value, c.value AS new_value,
       s.fetched_at AS old_fetched_at, c.fetched_at AS new_fetched_at, c.fetch_id
FROM series_values s JOIN cat_latest c ON c.series_id = s.series_id AND c.obs_date = s.obs_date
WHERE (c.fetched_at > s.fetched_at OR (c.fetched_at = s.fetched_at AND c.position >= s.position))
  AND c.value <> s.value
"""

INT_SERIES_TRUNCATION_SQL = "WITH " + _VALID + """,
ints AS (
  SELECT v.*, CASE WHEN v.value > -2147483649 AND v.value < 2147483648
                   THEN CAST(trunc(v.value) AS INTEGER) END AS int_value
  FROM valid v
  WHERE v.series_id IN (SELECT series_id FROM series_catalog WHERE upper(value_type) = 'INT')
)
SELECT fetch_id, position, series_id, obs_date, value, int_value FROM ints
WHERE value <> trunc(value) OR int_value IS NULL
"""

SERIES_VIEWS_SQL = """
SELECT s.series_id, c.target_table, c.metric_column, s.obs_date,
  CASE WHEN upper(c.value_type) = 'FLOAT' THEN s.value END AS float_value,
  CASE WHEN upper(c.value_type) = 'INT' AND s.value > -2147483649 AND s.value < 2147483648
       THEN CAST(trunc(s.value) AS INTEGER) END AS int_value
FROM series_values s JOIN series_catalog c ON s.series_id = c.series_id
"""

UNCATALOGED_SERIES_SQL = """
SELECT series_id, count(DISTINCT fetch_id) AS payloads, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM payloads
WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM series_catalog)
GROUP BY series_id
UNION ALL
SELECT series_id, count(DISTINCT fetch_id), min(fetched_at), max(fetched_at)
FROM payloads WHERE series_id IS NULL GROUP BY series_id
"""

LATE_PAYLOADS_SQL = "WITH " + _ELEMENTS + """,
newest AS (SELECT series_id, max(fetched_at) AS store_fetched_at FROM series_values GROUP BY 1)
SELECT u.fetch_id, u.series_id, u.fetched_at, n.store_fetched_at
FROM u JOIN newest n ON u.series_id = n.series_id
WHERE u.fetched_at < n.store_fetched_at
"""

PAYLOAD_REPEATED_DATES_SQL = "WITH " + _ELEMENTS + """
SELECT fetch_id, any_value(series_id) AS series_id, date_text, count(*) AS occurrences,
       arg_max(value_text, position) AS last_value_text,
       count(DISTINCT value_text) + max(CASE WHEN value_text IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM elements WHERE date_text IS NOT NULL
GROUP BY fetch_id, date_text HAVING count(*) > 1
"""

_CLASSIFIED = _VALID + """,
cls AS (
  SELECT p.fetch_id, p.series_id, p.fetched_at, p.http_status,
    (p.http_status IS NOT NULL AND p.http_status NOT BETWEEN 200 AND 299) AS http_error,
    (p.body IS NULL OR NOT coalesce(json_valid(p.body), false)) AS malformed,
    CASE WHEN coalesce(json_valid(p.body), false)
         THEN json_type(p.body) = 'OBJECT' AND json_type(p.body, '$.observations') = 'ARRAY'
         ELSE false END AS has_array
  FROM p
),
counts AS (
  SELECT c.fetch_id,
    CASE WHEN c.has_array
         THEN json_array_length(CASE WHEN c.has_array THEN p.body END, '$.observations') END AS n_obs
  FROM cls c JOIN p ON c.fetch_id = p.fetch_id
),
nvalid AS (SELECT fetch_id, count(*) AS n FROM valid GROUP BY 1),
status AS (
  SELECT c.fetch_id, c.series_id, c.fetched_at, c.http_error, c.has_array,
    CASE WHEN c.http_error THEN 'http_error'
         WHEN c.malformed THEN 'malformed'
         WHEN NOT coalesce(c.has_array, false) THEN 'missing_field'
         WHEN k.n_obs = 0 THEN 'empty'
         WHEN coalesce(v.n, 0) = 0 THEN 'no_valid_rows'
         ELSE 'ok' END AS status,
    CASE WHEN NOT c.http_error AND coalesce(c.has_array, false) THEN k.n_obs END AS observations,
    CASE WHEN NOT c.http_error AND coalesce(c.has_array, false) THEN coalesce(v.n, 0) ELSE 0 END
      AS valid_rows
  FROM cls c JOIN counts k ON c.fetch_id = k.fetch_id LEFT JOIN nvalid v ON c.fetch_id = v.fetch_id
)"""

PAYLOAD_STATUS_SQL = "WITH " + _CLASSIFIED + """
SELECT fetch_id, series_id, fetched_at, status, CAST(observations AS BIGINT) AS observations,
       CAST(valid_rows AS BIGINT) AS valid_rows
FROM status
"""

SERIES_STATUS_SQL = "WITH " + _CLASSIFIED + """,
per AS (
  SELECT series_id, count(*) AS payloads,
         count(*) FILTER (WHERE NOT http_error AND coalesce(has_array, false)) AS usable_payloads,
         sum(valid_rows) AS valid_rows
  FROM status GROUP BY series_id
)
SELECT c.series_id, coalesce(per.payloads, 0) AS payloads,
       coalesce(per.usable_payloads, 0) AS usable_payloads,
       CAST(coalesce(per.valid_rows, 0) AS BIGINT) AS valid_rows,
       CASE WHEN coalesce(per.payloads, 0) = 0 THEN 'no_payload'
            WHEN coalesce(per.valid_rows, 0) > 0 THEN 'ok' ELSE 'failed' END AS status
FROM series_catalog c LEFT JOIN per ON c.series_id = per.series_id
"""

SERIES_DATABASE_TABLES_SQL = "WITH " + _VALID + """,
staged AS (
  SELECT l.series_id, l.obs_date, c.target_table,
    CASE WHEN upper(c.value_type) = 'INT' THEN
      CASE WHEN l.value > -2147483649 AND l.value < 2147483648 THEN trunc(l.value) END
    ELSE l.value END AS value,
    upper(c.value_type) = 'INT' AND NOT (l.value > -2147483649 AND l.value < 2147483648) AS bad
  FROM cat_latest l JOIN series_catalog c ON l.series_id = c.series_id
),
failed AS (SELECT DISTINCT series_id FROM staged WHERE bad),
good AS (SELECT * FROM staged WHERE series_id NOT IN (SELECT series_id FROM failed)),
old AS (
  SELECT c.target_table, s.series_id, s.obs_date, s.value
  FROM series_values s JOIN series_catalog c ON s.series_id = c.series_id
)
SELECT target_table, obs_date, value FROM old
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.series_id = old.series_id AND g.obs_date = old.obs_date)
UNION ALL
SELECT target_table, obs_date, value FROM good
"""

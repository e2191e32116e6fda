WITH trimmed AS (
  SELECT regexp_replace(line, '\r$', '') AS s FROM weather_lines
), hours AS (
  SELECT DISTINCT substr(s, 5, 11) AS station, try_strptime(substr(s, 16, 10), '%Y%m%d%H') AS seen
  FROM trimmed
  WHERE length(s) >= 93 AND regexp_full_match(substr(s, 88, 5), '[-+0-9][0-9]{4}') AND substr(s, 88, 5) NOT IN ('+9999', '09999')
    AND substr(s, 93, 1) IN ('0', '1', '4', '5', '9') AND regexp_full_match(substr(s, 16, 10), '[0-9]{10}')
), walked AS (
  SELECT station, seen, lag(seen) OVER (PARTITION BY station ORDER BY seen) AS before FROM hours WHERE seen IS NOT NULL
)
SELECT station, before + INTERVAL 1 HOUR AS gap_start, seen AS gap_end, date_diff('hour', before, seen) - 1 AS n_hours
FROM walked WHERE date_diff('hour', before, seen) > 1

WITH trimmed AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS s FROM weather_lines GROUP BY ALL
), accepted AS (
  SELECT substr(s, 5, 11) AS station, substr(s, 16, 4) AS year, substr(s, 20, 2) AS month, CAST(substr(s, 88, 5) AS INTEGER) AS t
  FROM trimmed
  WHERE length(s) >= 93 AND regexp_full_match(substr(s, 88, 5), '[-+0-9][0-9]{4}')
    AND regexp_full_match(substr(s, 20, 2), '[0-9]{2}') AND substr(s, 93, 1) IN ('0', '1', '4', '5', '9')
), monthly AS (
  SELECT station, year, month, avg(t) AS mean FROM accepted WHERE t <> 9999 GROUP BY ALL
), normals AS (
  SELECT station, month, avg(mean) AS normal FROM monthly WHERE TRY_CAST(year AS INTEGER) BETWEEN 1961 AND 1990 GROUP BY ALL
)
SELECT year, round(avg(mean - normal), 6) AS anomaly, count(*) AS n_months, count(DISTINCT station) AS n_stations
FROM monthly JOIN normals USING (station, month) GROUP BY year

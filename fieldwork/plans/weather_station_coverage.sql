WITH copies AS (
  SELECT DISTINCT line_id, source_file, line FROM weather_lines
), trimmed AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS s FROM copies
), readings AS (
  SELECT line_id, substr(s, 5, 11) AS station, substr(s, 16, 4) AS year, substr(s, 16, 10) AS hour,
    CAST(substr(s, 88, 5) AS INTEGER) AS temperature, substr(s, 93, 1) AS quality
  FROM trimmed
  WHERE length(s) >= 93 AND regexp_full_match(substr(s, 88, 5), '[-+0-9][0-9]{4}')
    AND regexp_full_match(substr(s, 16, 10), '[0-9]{10}')
    AND TRY_CAST(substr(s, 16, 4) || '-' || substr(s, 20, 2) || '-' || substr(s, 22, 2) AS DATE) IS NOT NULL
    AND substr(s, 24, 2) <= '23'
), accepted AS (
  SELECT DISTINCT station, year, hour, line_id FROM readings
  WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')
), per_year AS (
  SELECT station, year, count(*) AS n_readings, count(DISTINCT hour) AS n_hours,
    CASE WHEN (CAST(year AS INTEGER) % 4 = 0 AND CAST(year AS INTEGER) % 100 <> 0)
              OR CAST(year AS INTEGER) % 400 = 0 THEN 8784 ELSE 8760 END AS hours_in_year
  FROM accepted GROUP BY station, year
)
SELECT station, year, n_readings, n_hours, hours_in_year, n_hours / hours_in_year AS coverage FROM per_year

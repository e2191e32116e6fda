WITH copies AS (
  SELECT DISTINCT line_id, source_file, line FROM weather_lines
), trimmed AS (
  SELECT line_id, source_file, line, regexp_replace(line, '\r$', '') AS s FROM copies
), readings AS (
  SELECT line_id, substr(s, 5, 11) AS station, substr(s, 16, 4) AS year,
    CASE WHEN regexp_full_match(substr(s, 20, 2), '[0-9]{2}') THEN CAST(substr(s, 20, 2) AS INTEGER) END AS month,
    CAST(substr(s, 88, 5) AS INTEGER) AS temperature, substr(s, 93, 1) AS quality
  FROM trimmed
  WHERE length(s) >= 93 AND regexp_full_match(substr(s, 88, 5), '[-+0-9][0-9]{4}')
), accepted AS (
  SELECT * FROM readings WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')
), minima AS (
  SELECT year, min(temperature) AS min_temperature FROM accepted GROUP BY year
)
SELECT m.year, m.min_temperature, min(a.line_id) AS line_id,
  arg_min(a.station, a.line_id) AS station, count(DISTINCT a.line_id)::BIGINT AS n_at_min
FROM minima m JOIN accepted a ON a.year = m.year AND a.temperature = m.min_temperature
GROUP BY m.year, m.min_temperature

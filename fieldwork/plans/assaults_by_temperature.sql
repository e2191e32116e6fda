WITH trimmed AS (
  SELECT regexp_replace(line, '\r$', '') AS s FROM weather_lines
), days AS (
  SELECT try_strptime(substr(s, 16, 8), '%Y%m%d')::DATE AS day, min(CAST(substr(s, 88, 5) AS INTEGER)) AS lowest
  FROM trimmed
  WHERE length(s) >= 93 AND regexp_full_match(substr(s, 88, 5), '[-+0-9][0-9]{4}') AND substr(s, 88, 5) NOT IN ('+9999', '09999')
    AND substr(s, 93, 1) IN ('0', '1', '4', '5', '9') AND substr(s, 5, 11) = '92121138581'
    AND regexp_full_match(substr(s, 16, 8), '[0-9]{8}')
  GROUP BY day
), copies AS (
  SELECT DISTINCT line_id, string_split(line, chr(9)) AS p FROM incident_lines
), records AS (
  SELECT line_id, lower(p[5]) AS category, CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(p[3], '%Y-%m-%dT%H:%M:%S')::DATE END AS day
  FROM copies WHERE len(p) >= 5 AND NOT (p[1] = 'X' AND p[5] = 'OFFENSE')
), assaults AS (
  SELECT day, count(*) AS n FROM records WHERE category = 'aggravated assault' GROUP BY day
), considered AS (
  SELECT (floor(lowest / 50.0) * 5)::INT AS band_c, coalesce(n, 0) AS n FROM days LEFT JOIN assaults USING (day)
  WHERE day BETWEEN (SELECT min(day) FROM records) AND (SELECT max(day) FROM records)
)
SELECT band_c, count(*) AS n_days, sum(n)::BIGINT AS n_assaults, sum(n) / count(*) AS per_day FROM considered GROUP BY band_c

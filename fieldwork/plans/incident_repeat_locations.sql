WITH copies AS (
  SELECT DISTINCT line_id, source_file, line FROM incident_lines
), split AS (
  SELECT line_id, source_file, line, string_split(line, chr(9)) AS p FROM copies
), recs AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(p[1] AS DOUBLE) END AS x,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(p[2] AS DOUBLE) END AS y,
    CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(p[3], '%Y-%m-%dT%H:%M:%S') END AS occurred,
    p[5] AS category, p[8] AS lat, p[9] AS lon
  FROM split
  WHERE len(p) >= 5 AND NOT (p[1] = 'X' AND p[5] = 'OFFENSE')
), pairs AS (
  SELECT line_id, category, lon || ',' || lat AS coordinates
  FROM recs WHERE coalesce(lat, '') <> '' AND coalesce(lon, '') <> ''
), per_location AS (
  SELECT coordinates, count(*)::BIGINT AS n, count(DISTINCT lower(category))::BIGINT AS n_categories
  FROM pairs GROUP BY coordinates HAVING count(*) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, coordinates) AS INTEGER) AS rank, coordinates, n, n_categories
FROM per_location ORDER BY n DESC, coordinates LIMIT 100

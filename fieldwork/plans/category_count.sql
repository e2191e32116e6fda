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
), dist AS (
  SELECT *, sqrt((x - CAST(1354326.897 AS DOUBLE)) * (x - CAST(1354326.897 AS DOUBLE))
               + (y - CAST(411447.7828 AS DOUBLE)) * (y - CAST(411447.7828 AS DOUBLE))) AS distance_ft
  FROM recs WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT 'rapeorrobbery' AS label, count(*)::BIGINT AS n
FROM recs WHERE lower(category) IN ('robbery', 'rape')
HAVING count(*) > 0

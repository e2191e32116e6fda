WITH copies AS (
  SELECT DISTINCT line_id, string_split(line, chr(9)) AS p FROM incident_lines
), points AS (
  SELECT line_id, CAST(p[1] AS DOUBLE) AS x, CAST(p[2] AS DOUBLE) AS y, try_strptime(p[3], '%Y-%m-%dT%H:%M:%S') AS t
  FROM copies
  WHERE len(p) >= 5 AND lower(p[5]) = 'aggravated assault' AND regexp_full_match(p[1], '[+-]?[0-9]+([.][0-9]+)?')
    AND regexp_full_match(p[2], '[+-]?[0-9]+([.][0-9]+)?')
    AND regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
), pairs AS (
  SELECT sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS d, abs(epoch(a.t) - epoch(b.t)) AS apart
  FROM points a JOIN points b ON a.line_id < b.line_id
), binned AS (
  SELECT CASE WHEN d <= 100 * CAST(3.28084 AS DOUBLE) THEN 100 WHEN d <= 200 * CAST(3.28084 AS DOUBLE) THEN 200
              ELSE 350 END AS ring_m, floor(apart / 604800)::INT AS week
  FROM pairs WHERE d <= 350 * CAST(3.28084 AS DOUBLE) AND apart < 56 * 86400
), counted AS (
  SELECT r.ring_m, w.week, count(b.week) AS n_pairs
  FROM (SELECT unnest([100, 200, 350]) AS ring_m) r CROSS JOIN (SELECT unnest(range(8))::INT AS week) w
  LEFT JOIN binned b ON b.ring_m = r.ring_m AND b.week = w.week GROUP BY r.ring_m, w.week
)
SELECT ring_m, week, n_pairs, sum(n_pairs) OVER (PARTITION BY ring_m) * sum(n_pairs) OVER (PARTITION BY week)
  / nullif(sum(n_pairs) OVER (), 0)::DOUBLE AS expected
FROM counted

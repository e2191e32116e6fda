WITH copies AS (
  SELECT DISTINCT line_id, source_file, line FROM incident_lines
), split AS (
  SELECT line_id, source_file, line, string_split(line, chr(9)) AS p FROM copies
), reasons AS (
  SELECT line_id, source_file, line, CASE
    WHEN len(p) < 5 THEN 'short'
    WHEN p[1] = 'X' AND p[5] = 'OFFENSE' THEN 'header'
    WHEN NOT regexp_full_match(p[1], '[+-]?[0-9]+([.][0-9]+)?')
      OR NOT regexp_full_match(p[2], '[+-]?[0-9]+([.][0-9]+)?') THEN 'no_xy'
    WHEN len(p) < 9 OR p[8] = '' OR p[9] = '' THEN 'no_latlon'
  END AS reason
  FROM split
)
SELECT line_id, source_file, reason, line FROM reasons WHERE reason IS NOT NULL

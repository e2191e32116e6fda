WITH copies AS (
  SELECT DISTINCT line_id, string_split(line, chr(9)) AS p FROM incident_lines
), points AS (
  SELECT line_id, CAST(p[1] AS DOUBLE) AS x, CAST(p[2] AS DOUBLE) AS y FROM copies
  WHERE len(p) >= 5 AND regexp_full_match(p[1], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(p[2], '[+-]?[0-9]+([.][0-9]+)?')
), measured AS (
  SELECT line_id, area_id, sqrt((x - center_x) * (x - center_x) + (y - center_y) * (y - center_y)) AS to_center,
    greatest(to_center - radius_m * CAST(3.28084 AS DOUBLE), 0) AS distance_ft
  FROM points CROSS JOIN map_areas
)
SELECT line_id, area_id, distance_ft FROM measured
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY distance_ft, to_center, area_id) = 1

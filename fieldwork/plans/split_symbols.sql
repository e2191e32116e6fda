SELECT line_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos, unnest(a) AS symbol
FROM (SELECT line_id, string_split(line, '') AS a FROM text_lines)

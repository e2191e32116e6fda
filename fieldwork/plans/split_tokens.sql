SELECT line_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos, unnest(a) AS token
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS a FROM text_lines)

SELECT symbol AS key, count(*)::BIGINT AS value
FROM (SELECT unnest(string_split(line, '')) AS symbol FROM text_lines) GROUP BY symbol

SELECT symbol, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(line, '')) AS symbol FROM text_lines) GROUP BY symbol

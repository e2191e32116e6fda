SELECT file_name, symbol, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(string_split(line, '')) AS symbol FROM text_lines) GROUP BY file_name, symbol

SELECT token, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines) GROUP BY token

SELECT DISTINCT token
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines)
WHERE contains(lower(token), 'fact')

SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM text_lines) GROUP BY word

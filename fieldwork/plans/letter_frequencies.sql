SELECT letter, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z]')) AS letter FROM text_lines) GROUP BY letter

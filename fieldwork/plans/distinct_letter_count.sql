SELECT count(DISTINCT s)::BIGINT AS n_distinct_letters FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z]')) AS s FROM text_lines)

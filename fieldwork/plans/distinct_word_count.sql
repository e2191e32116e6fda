SELECT count(DISTINCT w)::BIGINT AS n_distinct_words FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS w FROM text_lines)

SELECT count(*)::BIGINT AS n_words FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS w FROM text_lines)

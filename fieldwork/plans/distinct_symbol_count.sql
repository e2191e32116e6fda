SELECT count(DISTINCT s)::BIGINT AS n_distinct_symbols FROM (SELECT unnest(string_split(line, '')) AS s FROM text_lines)

SELECT count(*)::BIGINT AS n_lines FROM text_lines

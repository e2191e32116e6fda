SELECT coalesce(sum(greatest(length(line), 1)), 0)::BIGINT AS n_symbols FROM text_lines

SELECT word, file_name, count(*)::BIGINT AS n, list_sort(list_distinct(list(line_no))) AS line_nos
FROM (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM text_lines)
GROUP BY word, file_name

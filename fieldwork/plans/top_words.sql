SELECT CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM (
    SELECT word, count(*)::BIGINT AS n
    FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM text_lines) GROUP BY word))
WHERE rank <= 100

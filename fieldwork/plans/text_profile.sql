WITH w AS (
  SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM text_lines
), s AS (
  SELECT unnest(string_split(line, '')) AS symbol FROM text_lines
)
SELECT (SELECT count(*) FROM text_lines)::BIGINT AS n_lines,
  (SELECT count(*) FROM w)::BIGINT AS n_words,
  (SELECT count(DISTINCT word) FROM w)::BIGINT AS n_distinct_words,
  (SELECT count(*) FROM s)::BIGINT AS n_symbols,
  (SELECT count(DISTINCT symbol) FROM s)::BIGINT AS n_distinct_symbols,
  (SELECT count(DISTINCT symbol) FROM s WHERE regexp_full_match(symbol, '[A-Za-z]'))::BIGINT AS n_distinct_letters

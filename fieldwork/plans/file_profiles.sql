WITH l AS (
  SELECT file_name, line, regexp_extract_all(line, '[A-Za-z]+') AS ws, string_split(line, '') AS ss FROM text_lines
), a AS (
  SELECT file_name, count(*) AS n_lines, sum(len(ws)) AS n_words, sum(greatest(length(line), 1)) AS n_symbols
  FROM l GROUP BY file_name
), w AS (
  SELECT file_name, count(DISTINCT word) AS nd FROM (SELECT file_name, unnest(ws) AS word FROM l) GROUP BY file_name
), s AS (
  SELECT file_name, count(DISTINCT sym) AS nds,
    count(DISTINCT sym) FILTER (WHERE regexp_full_match(sym, '[A-Za-z]')) AS ndl
  FROM (SELECT file_name, unnest(ss) AS sym FROM l) GROUP BY file_name
)
SELECT a.file_name, a.n_lines::BIGINT AS n_lines, a.n_words::BIGINT AS n_words,
  coalesce(w.nd, 0)::BIGINT AS n_distinct_words, a.n_symbols::BIGINT AS n_symbols,
  coalesce(s.nds, 0)::BIGINT AS n_distinct_symbols, coalesce(s.ndl, 0)::BIGINT AS n_distinct_letters
FROM a LEFT JOIN w USING (file_name) LEFT JOIN s USING (file_name)

WITH n AS (
  SELECT file_id, replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS b FROM text_files
), files AS (
  SELECT file_id, CASE WHEN b = '' THEN CAST([] AS VARCHAR[])
    ELSE string_split(CASE WHEN suffix(b, chr(10)) THEN left(b, length(b) - 1) ELSE b END, chr(10)) END AS ls
  FROM n
), lines AS (
  SELECT file_id, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line FROM files
), l AS (
  SELECT file_id, line, regexp_extract_all(line, '[A-Za-z]+') AS ws, string_split(line, '') AS ss FROM lines
), a AS (
  SELECT file_id, count(*) AS n_lines, sum(len(ws)) AS n_words, sum(greatest(length(line), 1)) AS n_symbols
  FROM l GROUP BY file_id
), w AS (
  SELECT file_id, count(DISTINCT word) AS nd FROM (SELECT file_id, unnest(ws) AS word FROM l) GROUP BY file_id
), s AS (
  SELECT file_id, count(DISTINCT sym) AS nds,
    count(DISTINCT sym) FILTER (WHERE regexp_full_match(sym, '[A-Za-z]')) AS ndl
  FROM (SELECT file_id, unnest(ss) AS sym FROM l) GROUP BY file_id
)
SELECT f.file_id, coalesce(a.n_lines, 0)::BIGINT AS n_lines, coalesce(a.n_words, 0)::BIGINT AS n_words,
  coalesce(w.nd, 0)::BIGINT AS n_distinct_words, coalesce(a.n_symbols, 0)::BIGINT AS n_symbols,
  coalesce(s.nds, 0)::BIGINT AS n_distinct_symbols, coalesce(s.ndl, 0)::BIGINT AS n_distinct_letters
FROM text_files f LEFT JOIN a USING (file_id) LEFT JOIN w USING (file_id) LEFT JOIN s USING (file_id)

WITH files AS (
  SELECT file_id, list_transform(regexp_extract_all(coalesce(body, ''), '[A-Za-z]+'), lambda w: lower(w)) AS ws FROM text_files
), totals AS (
  SELECT count(*) AS n_files, avg(len(ws)) AS mean_length FROM files
), tf AS (
  SELECT file_id, len(ws) AS length, unnest(ws) AS word FROM files
), postings AS (
  SELECT file_id, length, word, count(*) AS tf FROM tf GROUP BY ALL
), df AS (
  SELECT word, count(*) AS df FROM postings GROUP BY word
), query AS (
  SELECT DISTINCT term_id, lower(unnest(regexp_extract_all(term, '[A-Za-z]+'))) AS word FROM search_terms
), scored AS (
  SELECT term_id, file_id, round(sum(ln(1 + (n_files - df + 0.5) / (df + 0.5)) * tf * 2.2
                                     / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM query JOIN postings USING (word) JOIN df USING (word), totals GROUP BY term_id, file_id
)
SELECT term_id, (row_number() OVER (PARTITION BY term_id ORDER BY score DESC, file_id))::INT AS rank, file_id, score
FROM scored QUALIFY rank <= 10

WITH n AS (
  SELECT file_id, replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS b FROM text_files
), files AS (
  SELECT file_id, CASE WHEN b = '' THEN CAST([] AS VARCHAR[])
    ELSE string_split(CASE WHEN suffix(b, chr(10)) THEN left(b, length(b) - 1) ELSE b END, chr(10)) END AS ls
  FROM n
), lines AS (
  SELECT file_id, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line FROM files
)
SELECT file_id, line_no, line FROM lines WHERE contains(line, 'tion')

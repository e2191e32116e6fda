WITH t AS (
  SELECT term_id, regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term FROM search_terms WHERE match_mode = 'line'
)
SELECT t.term_id, l.line_id FROM t JOIN text_lines l ON contains(l.line, t.term)

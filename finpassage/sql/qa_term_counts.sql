-- term_frequencies: the 200 most frequent lower-cased words of questions and answers, with weights
WITH t AS (
  SELECT input AS text FROM qa_records UNION ALL SELECT output FROM qa_records),
w AS (
  SELECT regexp_replace(lower(unnest(regexp_extract_all(translate(text, '.,', ''), '[\p{L}\p{N}_][\p{L}\p{N}_'']*'))), '''s$', '') AS term
  FROM t),
c AS (
  SELECT term, count(*) AS count FROM w
  WHERE length(term) > 0 AND NOT regexp_matches(term, '^\p{Nd}+$') GROUP BY term),
top AS (SELECT term, count FROM c ORDER BY count DESC, term LIMIT 200)
SELECT term, count, count / max(count) OVER () AS weight FROM top

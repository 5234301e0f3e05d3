-- sequence_packing: row ids then end token 2, in row_id order, cut into 1024-token sequences
WITH t AS (
  SELECT row_id, list_concat(ids, [2]) AS s FROM qa_tokens),
o AS (
  SELECT row_id, s, coalesce(sum(len(s)) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM t),
u AS (SELECT row_id, start, unnest(s) AS tok, generate_subscripts(s, 1) AS k FROM o),
g AS (SELECT (start + k - 1) AS gpos, tok FROM u),
n AS (SELECT sum(len(s)) // 1024 AS n_full FROM t)
SELECT (gpos // 1024)::BIGINT AS seq_idx, list(tok ORDER BY gpos) AS ids FROM g, n
WHERE gpos // 1024 < n_full GROUP BY gpos // 1024

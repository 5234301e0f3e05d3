-- length_grouped_batches: seed-42 order cut into groups of 200 rows, each sorted by length into batches of 4
WITH r AS (
  SELECT row_id, coalesce(len(ids), 0)::INTEGER AS n_tokens,
    row_number() OVER (ORDER BY md5('42:' || row_id::VARCHAR), row_id) AS pos
  FROM qa_tokens),
g AS (SELECT *, (pos - 1) // 200 AS grp FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY n_tokens DESC, row_id) - 1 AS rn FROM g)
SELECT row_id, (grp * 50 + rn // 4)::BIGINT AS batch, n_tokens FROM k

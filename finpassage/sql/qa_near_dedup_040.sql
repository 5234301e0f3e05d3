-- near_dedup at 0.40: keep rows whose depth in the similar-earlier-neighbour forest is even
WITH RECURSIVE p AS (
  SELECT row_id, list_transform(vector, lambda x: x::DOUBLE) AS v FROM qa_vectors
  WHERE row_id IN (SELECT row_id FROM qa_records)
    AND len(vector) = 64 AND list_bool_or(list_transform(vector, lambda x: x <> 0))
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))),
s AS (
  SELECT a.row_id, b.row_id AS nn,
    round(list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))), 6) AS score
  FROM p a JOIN p b ON a.row_id <> b.row_id),
best AS (
  SELECT row_id, nn, score FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, nn) AS r FROM s) WHERE r = 1),
edge AS (SELECT row_id, nn AS parent FROM best WHERE score >= 0.40 AND nn < row_id),
depth(row_id, d) AS (
  SELECT row_id, 0 FROM qa_records WHERE row_id NOT IN (SELECT row_id FROM edge)
  UNION ALL
  SELECT e.row_id, depth.d + 1 FROM edge e JOIN depth ON e.parent = depth.row_id)
SELECT q.row_id, q.instruction, q.input, q.output FROM qa_records q JOIN depth USING (row_id) WHERE d % 2 = 0

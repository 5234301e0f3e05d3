-- nearest_neighbor: most similar other usable vector, ties to the lower row_id
WITH p AS (
  SELECT row_id, list_transform(vector, lambda x: x::DOUBLE) AS v FROM qa_vectors
  WHERE len(vector) = 64 AND list_bool_or(list_transform(vector, lambda x: x <> 0))
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))),
s AS (
  SELECT a.row_id, b.row_id AS nn_row_id,
    round(list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))), 6) AS score
  FROM p a JOIN p b ON a.row_id <> b.row_id)
SELECT row_id, nn_row_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, nn_row_id) AS r FROM s) WHERE r = 1

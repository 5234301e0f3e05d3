-- vector_search: top 5 cosine per usable query over usable points (64 dimensions)
WITH p AS (
  SELECT row_id, list_transform(vector, lambda x: x::DOUBLE) AS v FROM qa_vectors
  WHERE len(vector) = 64 AND list_bool_or(list_transform(vector, lambda x: x <> 0))
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))),
q AS (
  SELECT query_id, list_transform(vector, lambda x: x::DOUBLE) AS v FROM search_queries
  WHERE len(vector) = 64 AND list_bool_or(list_transform(vector, lambda x: x <> 0))
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))),
s AS (
  SELECT q.query_id, p.row_id,
    round(list_dot_product(q.v, p.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(p.v, p.v))), 6) AS score
  FROM q, p)
SELECT * FROM (
  SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_id))::INTEGER AS rank, row_id, score
  FROM s) WHERE rank <= 5

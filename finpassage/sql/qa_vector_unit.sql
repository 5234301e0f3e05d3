-- l2_normalize: unit vectors in float with their double norm; unusable vectors get an error
WITH e AS (
  SELECT row_id, vector,
    CASE WHEN vector IS NULL THEN 'null vector'
         WHEN len(vector) = 0 THEN 'empty vector'
         WHEN list_bool_or(list_transform(vector, lambda x: x IS NULL)) THEN 'null element'
         WHEN list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x))) THEN 'non-finite element'
         WHEN list_bool_and(list_transform(vector, lambda x: x = 0)) THEN 'zero vector' END AS error
  FROM qa_vectors),
n AS (
  SELECT row_id, vector, error,
    CASE WHEN error IS NULL THEN sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
  FROM e)
SELECT row_id,
  CASE WHEN error IS NULL THEN list_transform(vector, lambda x: (x::DOUBLE / norm)::FLOAT) END AS vector,
  norm, error
FROM n

-- top_k_by_tokens: 50 rows with most tokens, lower row_id first
WITH c AS (
  SELECT row_id,
    coalesce(len(regexp_extract_all(instruction, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0)
    + coalesce(len(regexp_extract_all(input, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0)
    + coalesce(len(regexp_extract_all(output, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS total_tokens
  FROM qa_records)
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_tokens DESC, row_id) AS rank, row_id, total_tokens::BIGINT AS total_tokens FROM c)
WHERE rank <= 50

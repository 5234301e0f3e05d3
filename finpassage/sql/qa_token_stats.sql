-- token_stats: exact statistics of input, output and total token counts
WITH c AS (
  SELECT
    coalesce(len(regexp_extract_all(instruction, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS i,
    coalesce(len(regexp_extract_all(input, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS q,
    coalesce(len(regexp_extract_all(output, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS a
  FROM qa_records),
l AS (SELECT 'input' AS field, q AS n FROM c UNION ALL SELECT 'output', a FROM c UNION ALL SELECT 'total', i + q + a FROM c)
SELECT field, round_even(avg(n), 0)::BIGINT AS mean, min(n)::BIGINT AS min, max(n)::BIGINT AS max,
  quantile_cont(n, 0.25)::DOUBLE AS p25, quantile_cont(n, 0.5)::DOUBLE AS p50, quantile_cont(n, 0.75)::DOUBLE AS p75
FROM l GROUP BY field

-- token_histogram: 50 equal-width bins of input, output and total token counts, empty bins included
WITH c AS (
  SELECT
    coalesce(len(regexp_extract_all(instruction, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0)::BIGINT AS i,
    coalesce(len(regexp_extract_all(input, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0)::BIGINT AS q,
    coalesce(len(regexp_extract_all(output, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0)::BIGINT AS a
  FROM qa_records),
long AS (
  SELECT 'input' AS field, q AS n FROM c
  UNION ALL SELECT 'output', a FROM c
  UNION ALL SELECT 'total', i + q + a FROM c),
rng AS (
  SELECT field,
    CASE WHEN min(n) = max(n) THEN min(n) - 0.5 ELSE min(n) END::DOUBLE AS lo0,
    CASE WHEN min(n) = max(n) THEN max(n) + 0.5 ELSE max(n) END::DOUBLE AS hi0
  FROM long GROUP BY field),
binned AS (
  SELECT l.field, least(greatest(floor((l.n - r.lo0) * 50 / (r.hi0 - r.lo0))::INTEGER + 1, 1), 50) AS bin,
    count(*) AS cnt
  FROM long l JOIN rng r USING (field) GROUP BY ALL),
frame AS (
  SELECT field, lo0, hi0, b AS bin FROM rng, range(1, 51) t(b))
SELECT f.field, f.bin::INTEGER AS bin, f.lo0 + (f.bin - 1) * ((f.hi0 - f.lo0) / 50) AS lo,
  CASE WHEN f.bin = 50 THEN f.hi0 ELSE f.lo0 + f.bin * ((f.hi0 - f.lo0) / 50) END AS hi,
  coalesce(b.cnt, 0)::BIGINT AS count
FROM frame f LEFT JOIN binned b ON b.field = f.field AND b.bin = f.bin

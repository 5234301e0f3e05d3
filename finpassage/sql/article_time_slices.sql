-- time_slices: March 2024 in 4 slices by integer arithmetic on microseconds
WITH b AS (SELECT epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') AS lo, epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') AS hi)
SELECT id, created_at,
  least(((epoch_us(created_at) - lo + 1)::HUGEINT * 4 - 1) // (hi - lo), 3)::INTEGER AS slice
FROM news_articles, b
WHERE epoch_us(created_at) BETWEEN lo AND hi

-- lookback_filter: four days up to 2024-03-10 00:00 UTC, both ends inclusive
SELECT id, headline, created_at, updated_at, content, symbols, source FROM news_articles
WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-06 00:00:00+00' AND TIMESTAMPTZ '2024-03-10 00:00:00+00'

-- News volume and sentiment per ticker and UTC day
WITH news AS (
  SELECT ticker, CAST(created_at AS DATE) AS day, count(DISTINCT id) AS articles
  FROM (SELECT id, created_at, unnest(symbols) AS ticker FROM news_articles)
  WHERE ticker IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT ticker, CASE WHEN NOT isnan(sentiment.polarity) THEN sentiment.polarity END AS p,
    CASE WHEN regexp_full_match(date[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date[1:10] AS DATE) END AS day
  FROM sentiment_feed),
feed AS (
  SELECT ticker, day, count(*) AS items, count(*) FILTER (p < 0) AS negative, count(*) FILTER (p = 0) AS neutral,
    count(*) FILTER (p > 0) AS positive, round(avg(p), 9) AS mean_polarity
  FROM scored WHERE ticker IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT ticker, day, coalesce(articles, 0) AS articles, coalesce(items, 0) AS items, coalesce(negative, 0) AS negative,
  coalesce(neutral, 0) AS neutral, coalesce(positive, 0) AS positive, mean_polarity
FROM news FULL JOIN feed USING (ticker, day)

-- labelled_news_export: every feed item labelled by the sign of its polarity, as written and read back
SELECT item_id, title AS headline, date, content,
  CASE WHEN sentiment.polarity < 0 THEN 'Negative' WHEN sentiment.polarity = 0 THEN 'Neutral'
       WHEN sentiment.polarity > 0 THEN 'Positive' END AS sentiment
FROM sentiment_feed

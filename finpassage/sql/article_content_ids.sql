-- content_ids: MD5 of raw content and headline
SELECT id, updated_at, md5(content) AS content_id, md5(headline) AS headline_id FROM news_articles

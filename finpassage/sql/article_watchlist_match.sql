-- symbol_subscription: articles sharing an exact symbol with the watchlist
SELECT id, headline, created_at, updated_at, symbols, source FROM news_articles
WHERE coalesce(list_has_any(symbols, (SELECT list(symbol) FROM watchlist)), false)

-- Each watchlist's distinct non-null entries, at their first place.
SELECT watchlist_id, ticker, min(place)::INTEGER AS list_position
FROM (SELECT watchlist_id, unnest(tickers) AS ticker, generate_subscripts(tickers, 1) AS place FROM watchlists)
WHERE ticker IS NOT NULL
GROUP BY ALL

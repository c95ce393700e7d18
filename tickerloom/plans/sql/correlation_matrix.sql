-- Each watchlist's correlations as rows of a square matrix.
SELECT watchlist_id, ticker_a AS ticker,
       list(ticker_b ORDER BY list_position) AS tickers,
       list(correlation ORDER BY list_position) AS correlations
FROM (${watchlist_correlation})
JOIN (SELECT * RENAME (ticker AS ticker_b) FROM (${watchlist_entries})) USING (watchlist_id, ticker_b)
GROUP BY ALL

-- Each watchlist's closes per date, in list order.
WITH bars AS (${watchlist_bars})
SELECT watchlist_id, date,
       list(ticker ORDER BY list_position) AS tickers,
       list(close ORDER BY list_position) AS closes
FROM (SELECT DISTINCT watchlist_id, date FROM bars)
JOIN (SELECT DISTINCT watchlist_id, ticker, list_position FROM bars) USING (watchlist_id)
LEFT JOIN bars USING (watchlist_id, ticker, list_position, date)
GROUP BY ALL

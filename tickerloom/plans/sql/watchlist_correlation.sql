-- Every ordered pair of each watchlist.
WITH series AS (SELECT * RENAME (watchlist_id AS scope) FROM (${watchlist_bars}))
SELECT scope AS watchlist_id, ticker_a, ticker_b, observations, correlation FROM (${series_correlations})

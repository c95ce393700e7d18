-- Each watchlist pair over its last 30 dates and over all.
WITH series AS (SELECT * RENAME (watchlist_id AS scope) FROM (${watchlist_bars}))
SELECT scope AS watchlist_id, ticker_a, ticker_b, recent_observations, recent_correlation,
       correlation AS period_correlation
FROM (${series_correlations})
WHERE ticker_a < ticker_b

-- Each watchlist's summary on its own bars, with issues and places.
WITH series AS (SELECT * RENAME (watchlist_id AS scope) FROM (${watchlist_bars}))
SELECT scope AS watchlist_id, summary.* EXCLUDE (scope, last_date), issues,
       row_number() OVER (PARTITION BY scope ORDER BY cumulative_return_percent DESC NULLS LAST, ticker) AS place
FROM (${series_summary}) AS summary JOIN (${series_checks}) USING (scope, ticker)

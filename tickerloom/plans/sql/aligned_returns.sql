-- Each watchlist's tickers on its calendar, with carried closes and their returns.
WITH series AS (SELECT * RENAME (watchlist_id AS scope) FROM (${watchlist_bars}))
SELECT * EXCLUDE (is_recent) RENAME (scope AS watchlist_id) FROM (${series_aligned})

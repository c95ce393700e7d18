-- Each watchlist's report, apart from the time of the run.
WITH summary AS (SELECT * FROM (${watchlist_run}) JOIN (${watchlist_entries}) USING (watchlist_id, ticker)),
lists AS (SELECT watchlist_id, list(ticker ORDER BY list_position) AS loaded FROM summary GROUP BY ALL),
ends AS (
    SELECT watchlist_id,
           arg_min(ticker, place) AS top_performer,
           arg_min(cumulative_return_percent, place) AS top_return_percent,
           arg_max(ticker, place) AS worst_performer,
           arg_max(cumulative_return_percent, place) AS worst_return_percent
    FROM summary
    WHERE cumulative_return_percent IS NOT NULL
    GROUP BY ALL
)
SELECT watchlist_id, coalesce(loaded, []) AS tickers_processed, ends.* EXCLUDE (watchlist_id)
FROM watchlists LEFT JOIN lists USING (watchlist_id) LEFT JOIN ends USING (watchlist_id)

-- Whether each requested ticker loaded, and why not.
WITH found AS (
    SELECT watchlist_id, ticker, count(date) > 0 AS loaded, count(date) AS row_count,
           min(date) AS first_date, max(date) AS last_date
    FROM (${watchlist_entries}) LEFT JOIN (${watchlist_bars}) USING (watchlist_id, ticker)
    GROUP BY ALL
)
SELECT found.*,
       CASE WHEN loaded THEN NULL
            WHEN period NOT IN (SELECT period FROM (${period_lengths})) THEN 'bad_period'
            WHEN ticker NOT IN (SELECT ticker FROM price_bars) THEN 'unknown_ticker'
            ELSE 'no_bars_in_period'
       END AS reason,
       len(tickers) AS tickers_requested,
       count(*) FILTER (loaded) OVER (PARTITION BY watchlist_id) AS tickers_loaded
FROM found JOIN watchlists USING (watchlist_id)

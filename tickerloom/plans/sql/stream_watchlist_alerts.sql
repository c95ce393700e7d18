-- The feed bars that enter an RSI zone, once for each watchlist with that ticker.
WITH entries AS (
    SELECT *
    FROM (SELECT *, ${rsi_zone} AS zone FROM (${feed_indicators}))
    QUALIFY zone <> coalesce(lag(zone) OVER (PARTITION BY ticker ORDER BY date), 'none')
)
SELECT watchlist_id, ticker, date, zone, rsi_14, close FROM entries JOIN (${watchlist_entries}) USING (ticker)

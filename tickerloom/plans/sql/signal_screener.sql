-- The other reports' findings on each ticker, side by side.
WITH trends AS (
    SELECT ticker, arg_max(trend_signal, date) AS trend_signal FROM (${labelled_trends}) GROUP BY ALL
), followers AS (SELECT ticker, count(*) AS n FROM (${watchlist_entries}) GROUP BY ALL)
SELECT ticker, sector, last_date, risk.cumulative_return_percent, sharpe_proxy, risk_category, rsi_signal,
       trend_signal, avg_volume, issues, coalesce(n, 0) AS watchlist_count
FROM (${risk_return}) AS risk
JOIN (${rsi_signals}) USING (ticker)
JOIN (${liquidity_ranking}) USING (ticker)
JOIN (${validate_bars}) USING (ticker)
JOIN (${ingest_profile}) USING (ticker)
LEFT JOIN trends USING (ticker)
LEFT JOIN listings USING (ticker)
LEFT JOIN followers USING (ticker)

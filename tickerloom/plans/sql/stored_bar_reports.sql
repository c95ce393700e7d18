-- Each ticker's return, issues and deepest fall, and the number of bars on which its short average led.
WITH series AS (SELECT 0 AS scope, * FROM (${extract_bars})), trends AS (
    SELECT ticker, count(*) FILTER (ma_7 > ma_30) AS bullish_bars FROM (${series_indicators}) GROUP BY ALL
)
SELECT ticker, trading_days, cumulative_return_percent, issues, max_drawdown_percent, bullish_bars
FROM (${series_summary})
JOIN (${series_checks}) USING (ticker)
JOIN trends USING (ticker)
LEFT JOIN (${max_drawdown}) USING (ticker)

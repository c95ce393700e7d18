-- Each ticker's deepest fall from an earlier high.
WITH peaks AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM (${extract_bars})
    WHERE close > 0
), falls AS (SELECT *, (close / peak - 1) * 100 AS drawdown FROM peaks), troughs AS (
    SELECT ticker, date AS trough_date, peak AS trough_peak
    FROM falls
    WHERE drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, date) = 1
)
SELECT ticker,
       min(drawdown) AS max_drawdown_percent,
       max(date) FILTER (date < trough_date AND close = trough_peak) AS peak_date,
       trough_date,
       min(date) FILTER (date > trough_date AND close >= trough_peak) AS recovery_date,
       arg_max(drawdown, date) AS current_drawdown_percent
FROM falls LEFT JOIN troughs USING (ticker)
GROUP BY ALL

-- Unbroken runs of trading days on which a ticker has no bar.
WITH present AS (
    SELECT DISTINCT ticker, exchange_code, timezone(time_zone, bar_time)::DATE AS trading_day, true AS has_bar
    FROM price_bars JOIN listings USING (ticker) JOIN (${exchange_zones}) USING (exchange_code)
), spans AS (
    SELECT ticker, exchange_code, min(trading_day) AS first_day, max(trading_day) AS last_day
    FROM present
    GROUP BY ALL
), expected AS (
    SELECT *, count(has_bar) OVER (PARTITION BY ticker ORDER BY trading_day) AS bars_so_far
    FROM spans
    JOIN (SELECT DISTINCT * FROM trading_calendar) USING (exchange_code)
    LEFT JOIN present USING (ticker, exchange_code, trading_day)
    WHERE trading_day BETWEEN first_day AND last_day
)
SELECT ticker, min(trading_day) AS first_missing, max(trading_day) AS last_missing, count(*) AS missing_days,
       exchange_code
FROM expected
WHERE has_bar IS NULL
GROUP BY ticker, exchange_code, bars_so_far

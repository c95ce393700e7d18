-- The trading days between each ticker's last bar and the market's latest day.
WITH tickers AS (
    SELECT ticker, exchange_code, time_zone, timezone(coalesce(time_zone, 'UTC'), last_bar)::DATE AS last_day
    FROM (SELECT ticker, max(bar_time) AS last_bar FROM price_bars GROUP BY ALL)
    FULL JOIN listings USING (ticker)
    LEFT JOIN (${exchange_zones}) USING (exchange_code)
), counted AS (
    SELECT ticker, exchange_code, last_day,
           CASE WHEN time_zone IS NOT NULL AND last_day IS NOT NULL THEN (
               SELECT count(DISTINCT trading_day)
               FROM trading_calendar
               WHERE exchange_code = tickers.exchange_code AND trading_day > last_day AND trading_day <= (${latest_day})
           ) END AS days_behind
    FROM tickers
)
SELECT *,
       CASE WHEN last_day IS NULL THEN 'no_bars'
            WHEN days_behind IS NULL THEN 'unknown_exchange'
            ELSE if(days_behind > 0, 'behind', 'current')
       END AS status
FROM counted

-- Counts of rising, falling and signalling bars per exchange and local day.
WITH days AS (
    SELECT coalesce(exchange_code, 'UNKNOWN') AS exchange_code,
           timezone(coalesce(time_zone, 'UTC'), make_timestamptz(epoch_us(date)))::DATE AS trading_day,
           count(*) AS bars,
           count(*) FILTER (daily_return_percent > 0) AS gainers,
           count(*) FILTER (daily_return_percent < 0) AS losers,
           count(*) FILTER (ma_7 > ma_30) AS bullish,
           count(*) FILTER (rsi_14 > 70) AS overbought,
           count(*) FILTER (rsi_14 < 30) AS oversold,
           try_cast(sum(volume) AS BIGINT) AS total_volume,
           median(daily_return_percent) AS median_return_percent
    FROM (${enrich_bars}) LEFT JOIN listings USING (ticker) LEFT JOIN (${exchange_zones}) USING (exchange_code)
    GROUP BY 1, 2
)
SELECT *, (sum(gainers - losers) OVER (PARTITION BY exchange_code ORDER BY trading_day))::BIGINT AS advance_decline
FROM days

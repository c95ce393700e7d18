-- Forward returns after each kind of signal.
WITH bars AS (
    SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM (${extract_bars})
), events AS (
    SELECT ticker, date, lower(trend_signal[:7]) || '_cross' AS signal_name FROM (${ma_crossovers})
    UNION ALL SELECT ticker, start_date, zone FROM (${rsi_episodes})
    UNION ALL SELECT ticker, date, 'any_bar' FROM bars
), headings AS (
    SELECT signal_name, unnest([1, 7, 30]) AS horizon
    FROM (SELECT unnest(['bullish_cross', 'bearish_cross', 'overbought', 'oversold', 'any_bar']) AS signal_name)
), moves AS (
    SELECT signal_name, horizon, later.close > bars.close AS gained, (later.close / bars.close - 1) * 100 AS change
    FROM events JOIN headings USING (signal_name) JOIN bars USING (ticker, date)
    JOIN bars AS later ON later.ticker = bars.ticker AND later.n = bars.n + horizon
    WHERE bars.close > 0 AND later.close > 0
)
SELECT signal_name, horizon, count(change) AS event_count, avg(gained::INTEGER) AS gain_share,
       avg(change) AS mean_return_percent, median(change) AS median_return_percent
FROM headings LEFT JOIN moves USING (signal_name, horizon)
GROUP BY ALL

-- One summary row for each scope and ticker of `series`.
WITH totals AS (
    SELECT scope, ticker,
           max(date) AS last_date,
           first(close ORDER BY date) AS first_close,
           last(close ORDER BY date) AS last_close,
           last(cumulative_return_percent ORDER BY date) AS last_return,
           last(volatility_30d_percent ORDER BY date) AS last_volatility,
           last(rsi_14 ORDER BY date) AS last_rsi,
           sum(round(daily_return_percent * 1e4)::HUGEINT) AS units,
           nullif(count(daily_return_percent), 0) AS n,
           (sum(volume) // nullif(count(volume), 0))::BIGINT AS avg_volume,
           count(*) AS trading_days
    FROM (${series_indicators})
    GROUP BY ALL
)
SELECT scope, ticker, last_date,
       round_even(first_close * 100, 0) / 100 + 0.0 AS start_price,
       round_even(last_close * 100, 0) / 100 + 0.0 AS end_price,
       round_even(last_return * 100, 0) / 100 + 0.0 AS cumulative_return_percent,
       -- Whole-number division, half to even: an odd quotient tips an exact half upward.
       sign(units) * (abs(units) // n + (2 * (abs(units) % n) + abs(units) // n % 2 > n)::INTEGER) / 1e4
           AS avg_daily_return_percent,
       last_volatility AS volatility_30d_percent,
       round_even(last_rsi * 10, 0) / 10 AS rsi_14,
       avg_volume, trading_days
FROM totals

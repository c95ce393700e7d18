-- The bars of `series` with their seven indicators.
WITH carried AS (
    SELECT *,
           last_value(close IGNORE NULLS) OVER so_far AS carried,
           first_value(close IGNORE NULLS) OVER so_far AS base,
           close - lag(close) OVER (PARTITION BY scope, ticker ORDER BY date) AS change
    FROM series
    WINDOW so_far AS (PARTITION BY scope, ticker ORDER BY date ROWS UNBOUNDED PRECEDING)
), lagged AS (
    SELECT *,
           lag(carried) OVER ordered AS previous,
           count(CASE WHEN close = 0 THEN 1 END)
               OVER (ordered ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS zeros
    FROM carried
    WINDOW ordered AS (PARTITION BY scope, ticker ORDER BY date)
), returned AS (
    SELECT *,
           round_even((carried / nullif(previous, 0) - 1) * 100 * 1e4, 0) / 1e4 + 0.0 AS daily_return_percent,
           CASE WHEN previous IS NOT NULL AND zeros = 0
                THEN round_even((carried / base - 1) * 100 * 1e4, 0) / 1e4 + 0.0
           END AS cumulative_return_percent
    FROM lagged
), framed AS (
    SELECT *,
           CASE WHEN count(close) OVER last_7 = 7 THEN sum(close) OVER last_7 / 7 END AS mean_7,
           CASE WHEN count(close) OVER last_30 = 30 THEN sum(close) OVER last_30 / 30 END AS mean_30,
           CASE WHEN count(daily_return_percent) OVER last_30 = 30
                THEN stddev_samp(daily_return_percent) OVER last_30
           END AS deviation,
           CASE WHEN count(change) OVER last_14 = 14 THEN sum(greatest(change, 0)) OVER last_14 END AS rises,
           sum(greatest(-change, 0)) OVER last_14 AS falls
    FROM returned
    WINDOW last_7 AS (PARTITION BY scope, ticker ORDER BY date ROWS 6 PRECEDING),
           last_14 AS (PARTITION BY scope, ticker ORDER BY date ROWS 13 PRECEDING),
           last_30 AS (PARTITION BY scope, ticker ORDER BY date ROWS 29 PRECEDING)
)
SELECT * EXCLUDE (carried, base, change, previous, zeros, mean_7, mean_30, deviation, rises, falls),
       round_even(mean_7 * 100, 0) / 100 + 0.0 AS ma_7,
       round_even(mean_30 * 100, 0) / 100 + 0.0 AS ma_30,
       round_even(deviation * sqrt(252) * 100, 0) / 100 AS volatility_30d_percent,
       round_even(100 * rises / nullif(rises + falls, 0) * 100, 0) / 100 + 0.0 AS rsi_14,
       round_even((high - low) * 100, 0) / 100 + 0.0 AS trading_range
FROM framed

-- The four basic checks, counted for each scope and ticker of `series`.
WITH spaced AS (
    SELECT *, epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY scope, ticker ORDER BY date)) AS micros
    FROM series
), counts AS (
    SELECT scope, ticker,
           count(*) - count(open) AS null_open,
           count(*) - count(high) AS null_high,
           count(*) - count(low) AS null_low,
           count(*) - count(close) AS null_close,
           count(*) - count(volume) AS null_volume,
           count(*) FILTER (open <= 0 OR close <= 0) AS bad_price_rows,
           count(*) FILTER (volume = 0) AS zero_volume_rows,
           count(*) FILTER (micros // 86400000000 > 5) AS date_gaps
    FROM spaced
    GROUP BY ALL
)
SELECT *,
       null_open + null_high + null_low + null_close + null_volume
           + bad_price_rows + zero_volume_rows + date_gaps AS issues
FROM counts

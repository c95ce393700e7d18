-- Returns that do not carry a close over a missing one.
WITH factors AS (
    SELECT ticker, date, close, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS factor
    FROM (${extract_bars})
), compounded AS (
    SELECT *,
           list_product(list(factor) OVER (ordered ROWS UNBOUNDED PRECEDING)) AS growth,
           count(CASE WHEN close = 0 THEN 1 END)
               OVER (ordered ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS zeros
    FROM factors
    WINDOW ordered AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, close,
       round_even((factor - 1) * 100 * 1e4, 0) / 1e4 + 0.0 AS daily_return_percent,
       CASE WHEN factor IS NOT NULL AND zeros = 0 THEN round_even((growth - 1) * 100 * 1e4, 0) / 1e4 + 0.0 END
           AS cumulative_return_percent
FROM compounded

-- Consecutive bars that are more than five whole days apart.
WITH steps AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date, date FROM (${extract_bars})
)
SELECT *, (epoch_us(date) - epoch_us(prev_date)) // 86400000000 AS gap_days FROM steps WHERE gap_days > 5

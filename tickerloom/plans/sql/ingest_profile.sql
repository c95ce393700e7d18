-- Rows, fetches, bars and late bars per ticker.
WITH landed AS (
    SELECT ticker, count(*) AS landed_rows, count(DISTINCT fetch_id) AS fetches FROM price_bars GROUP BY ALL
), bars AS (
    SELECT *, min(seq) OVER later < seq AS is_late
    FROM (${extract_bars})
    WINDOW later AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT ticker, landed_rows, fetches, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (is_late) AS late_bars
FROM landed JOIN bars USING (ticker)
GROUP BY ALL

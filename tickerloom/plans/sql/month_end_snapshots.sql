-- The six-month summary at the end of each month, from the rows landed by then.
WITH landed AS (${deliveries}), cuts AS (
    SELECT DISTINCT strftime(landed_at, '%Y-%m') AS scope, date_trunc('month', landed_at) + INTERVAL 1 MONTH AS cut
    FROM landed
), series AS (
    SELECT * FROM landed JOIN cuts ON landed_at < cut AND date < cut AND date >= cut - INTERVAL 6 MONTH
    QUALIFY row_number() OVER (PARTITION BY scope, ticker, date ORDER BY seq) = 1
)
SELECT * RENAME (scope AS snapshot) FROM (${series_summary})

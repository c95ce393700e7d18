-- Rows and faults per hour of landing.
WITH hours AS (
    SELECT date_trunc('hour', landed_at) AS hour_start,
           count(*) AS landed_rows,
           5 * count(*) - count(open) - count(high) - count(low) - count(close) - count(volume) AS null_cells,
           count(*) FILTER (open <= 0 OR close <= 0) AS bad_price_rows,
           count(*) FILTER (volume = 0) AS zero_volume_rows
    FROM (${deliveries})
    GROUP BY ALL
)
SELECT *, null_cells + bad_price_rows + zero_volume_rows AS issues, if(issues > 0, 'WARNING', 'INFO') AS level
FROM hours

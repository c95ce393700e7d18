-- The rows that each watchlist's four exported tables hold.
WITH sizes AS (
    SELECT watchlist_id,
           count(DISTINCT date) AS combined_prices,
           count(DISTINCT ticker) AS performance_summary,
           count(DISTINCT ticker) AS correlation_matrix,
           least(count(*), 20) AS top_movers
    FROM (${watchlist_bars})
    GROUP BY ALL
)
SELECT * FROM sizes
UNPIVOT (row_count FOR table_name IN (combined_prices, performance_summary, correlation_matrix, top_movers))

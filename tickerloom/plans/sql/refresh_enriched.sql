-- The enriched bars, each compared with what the rows landed before July 2024 gave.
WITH stored AS (
    WITH series AS (
        SELECT 0 AS scope, ticker, date, close, high, low
        FROM (${deliveries})
        WHERE landed_at < TIMESTAMP '2024-07-01'
        QUALIFY seq = min(seq) OVER (PARTITION BY ticker, date)
    )
    SELECT * EXCLUDE (scope, high, low) FROM (${series_indicators})
)
SELECT fresh.*,
       CASE WHEN stored.ticker IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM fresh THEN 'updated'
            ELSE 'unchanged'
       END AS change_kind
FROM (${stream_enrich_bars}) AS fresh LEFT JOIN stored ON stored.ticker = fresh.ticker AND stored.date = fresh.date

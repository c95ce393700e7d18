-- Each ticker's summary figures, its last enriched bar and its number of top moves.
WITH latest AS (
    SELECT ticker, count(*) OVER (PARTITION BY ticker) AS enriched_rows, date AS last_date,
           close, daily_return_percent, ma_7, rsi_14
    FROM (${enrich_bars})
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
), moves AS (SELECT ticker, count(*) AS n FROM (${top_movers}) GROUP BY ALL)
SELECT ticker, cumulative_return_percent, avg_volume, latest.* EXCLUDE (ticker), coalesce(n, 0) AS mover_rows
FROM (${performance_summary}) JOIN latest USING (ticker) LEFT JOIN moves USING (ticker)

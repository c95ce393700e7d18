-- Each bar from the first source that has it.
WITH stacked AS (
    SELECT *, 'provider' AS source, 1 AS turn FROM (${extract_bars})
    UNION ALL BY NAME SELECT *, 'files' AS source, 2 AS turn FROM (${ingest_bar_files})
    UNION ALL BY NAME SELECT *, 'messages' AS source, 3 AS turn FROM (${ingest_bar_messages})
)
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, source,
       (count(*) OVER (PARTITION BY ticker, date))::INTEGER AS source_count
FROM stacked
QUALIFY turn = min(turn) OVER (PARTITION BY ticker, date)

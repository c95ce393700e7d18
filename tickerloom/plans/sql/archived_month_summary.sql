-- Each ticker's latest month in one row.
WITH series AS (SELECT 0 AS scope, * FROM (${extract_bars}) WHERE date::DATE > (${latest_day}) - INTERVAL 1 MONTH)
SELECT * EXCLUDE (scope, last_date) FROM (${series_summary})

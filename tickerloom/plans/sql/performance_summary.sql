-- Each ticker's whole history in one row.
WITH series AS (SELECT 0 AS scope, * FROM (${extract_bars}))
SELECT * EXCLUDE (scope, last_date) FROM (${series_summary})

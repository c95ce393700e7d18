-- Every clean bar with its indicators.
WITH series AS (SELECT 0 AS scope, * FROM (${extract_bars}))
SELECT * EXCLUDE (scope, seq) FROM (${series_indicators})

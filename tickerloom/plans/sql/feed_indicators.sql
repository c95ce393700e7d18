-- The indicators of the feed's bars alone.
WITH series AS (SELECT 0 AS scope, * FROM (${ingest_bar_messages}))
SELECT * FROM (${series_indicators})

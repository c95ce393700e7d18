-- The last six months' enriched bars, and the whole history of the tickers that have none in them.
WITH recent AS (
    WITH series AS (SELECT 0 AS scope, * FROM (${half_year_bars}))
    SELECT * EXCLUDE (scope, seq) FROM (${series_indicators})
)
SELECT * FROM recent
UNION ALL
SELECT * FROM (${enrich_bars}) WHERE ticker NOT IN (SELECT ticker FROM recent)

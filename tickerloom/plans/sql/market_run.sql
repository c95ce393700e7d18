-- The last six months' summary, with each ticker's issues and its share of the 20 top movers.
WITH series AS (SELECT 0 AS scope, * FROM (${half_year_bars})), movers AS (
    SELECT ticker FROM (${series_indicators})
    ORDER BY abs(daily_return_percent) DESC NULLS LAST, ticker, date
    LIMIT 20
)
SELECT summary.* EXCLUDE (scope, last_date), issues,
       (SELECT count(*) FROM movers WHERE movers.ticker = summary.ticker) AS top_moves
FROM (${series_summary}) AS summary JOIN (${series_checks}) USING (scope, ticker)

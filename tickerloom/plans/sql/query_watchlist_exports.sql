-- What each watchlist's four exported tables say about each of its tickers.
WITH series AS (SELECT * RENAME (watchlist_id AS scope) FROM (${watchlist_bars})), closes AS (
    SELECT scope, ticker, count(close) AS close_count,
           last(close ORDER BY date) FILTER (close IS NOT NULL) AS last_close,
           max(date) FILTER (close IS NOT NULL) AS last_close_date
    FROM series GROUP BY ALL
), partners AS (
    SELECT scope, ticker_a AS ticker, ticker_b AS closest_ticker, correlation AS closest_correlation
    FROM (${series_correlations})
    WHERE ticker_a <> ticker_b AND correlation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scope, ticker_a ORDER BY correlation DESC, ticker_b) = 1
), movers AS (
    SELECT scope, ticker FROM (${series_indicators})
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY abs(daily_return_percent) DESC NULLS LAST, ticker, date) <= 20
)
SELECT scope AS watchlist_id, ticker, price_rows, close_count, last_close, last_close_date, closest_ticker,
       closest_correlation, cumulative_return_percent, coalesce(mover_rows, 0) AS mover_rows
FROM closes
JOIN (SELECT scope, count(DISTINCT date) AS price_rows FROM series GROUP BY ALL) USING (scope)
JOIN (${series_summary}) USING (scope, ticker)
LEFT JOIN partners USING (scope, ticker)
LEFT JOIN (SELECT scope, ticker, count(*) AS mover_rows FROM movers GROUP BY ALL) USING (scope, ticker)

-- The defined correlations between two different established tickers, in both directions.
WITH series AS (SELECT 0 AS scope, * FROM (${extract_bars}))
SELECT ticker_a AS ticker, ticker_b AS peer, correlation
FROM (${series_correlations})
WHERE ticker_a <> ticker_b AND correlation IS NOT NULL
  AND ticker_a IN (${established_tickers}) AND ticker_b IN (${established_tickers})

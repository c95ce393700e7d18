-- What a run over all watchlists logs, apart from its time.
WITH series AS (SELECT * RENAME (watchlist_id AS scope) FROM (${watchlist_bars})),
sizes AS (SELECT scope AS watchlist_id, ticker, count(*) AS bars FROM series GROUP BY ALL),
checks AS (
    SELECT * RENAME (scope AS watchlist_id), null_open + null_high + null_low + null_close + null_volume AS null_cells
    FROM (${series_checks})
), totals AS (
    SELECT watchlist_id, coalesce(len(tickers), 0) AS tickers_requested, count(ticker) AS tickers_loaded,
           coalesce(sum(issues), 0)::BIGINT AS total_issues
    FROM watchlists LEFT JOIN checks USING (watchlist_id)
    GROUP BY ALL
)
SELECT watchlist_id, 'extract' AS stage, ticker AS subject, 'rows' AS metric, coalesce(bars, 0) AS value,
       if(bars IS NULL, 'ERROR', 'INFO') AS level
FROM (${watchlist_entries}) LEFT JOIN sizes USING (watchlist_id, ticker)
UNION ALL
SELECT watchlist_id, 'validate', ticker, metric, value, if(value > 0, 'WARNING', 'INFO')
FROM checks UNPIVOT (value FOR metric IN (null_cells, bad_price_rows, zero_volume_rows, date_gaps))
UNION ALL
SELECT watchlist_id, 'load', ticker, 'rows', bars, 'INFO' FROM sizes
UNION ALL
SELECT watchlist_id, 'run', 'all', metric, value, 'INFO'
FROM totals UNPIVOT (value FOR metric IN (tickers_requested, tickers_loaded, total_issues))

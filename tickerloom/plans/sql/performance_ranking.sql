-- Tickers placed by cumulative return.
SELECT * EXCLUDE (avg_daily_return_percent, avg_volume),
       row_number() OVER (ORDER BY cumulative_return_percent DESC NULLS LAST, ticker) AS place
FROM (${performance_summary})

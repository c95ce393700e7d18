-- Closes scaled by all later splits and dividends.
SELECT ticker, date, close,
       coalesce(product(if(stock_splits > 0, 1 / stock_splits, 1)) OVER later, 1) AS split_factor,
       coalesce(product(if(close > 0 AND dividends > 0, close / (close + dividends), 1)) OVER later, 1)
           AS dividend_factor,
       close * split_factor * dividend_factor AS adjusted_close
FROM (${extract_bars})
WINDOW later AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)

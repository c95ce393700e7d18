-- The first delivery of every bar, in UTC, with non-finite values as null.
SELECT ticker, make_timestamp(epoch_us(bar_time)) AS date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume,
       CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
       CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits,
       seq
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY seq) = 1

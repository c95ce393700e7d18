-- Every landed row once, with times in UTC and non-finite prices as null.
SELECT DISTINCT seq, fetch_id, ticker,
       make_timestamp(epoch_us(bar_time)) AS date,
       make_timestamp(epoch_us(landed_at)) AS landed_at,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume
FROM price_bars

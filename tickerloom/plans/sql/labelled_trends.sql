-- The bars that have both moving averages, with their trend.
SELECT ticker, date, close, ma_7, ma_30, ${trend_label} AS trend_signal
FROM (${enrich_bars})
WHERE trend_signal IS NOT NULL

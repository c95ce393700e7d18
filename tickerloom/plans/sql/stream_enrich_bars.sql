-- Every clean bar's close and indicators.
SELECT * EXCLUDE (open, high, low, volume, dividends, stock_splits) FROM (${enrich_bars})

-- The 20 largest absolute daily returns.
SELECT ticker, date, daily_return_percent, close, volume,
       row_number() OVER (ORDER BY abs(daily_return_percent) DESC NULLS LAST, ticker, date) AS place
FROM (${enrich_bars})
QUALIFY place <= 20

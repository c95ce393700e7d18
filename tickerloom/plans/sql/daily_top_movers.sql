-- The ten largest absolute returns of each UTC day.
SELECT date::DATE AS utc_day,
       row_number() OVER (PARTITION BY date::DATE ORDER BY abs(daily_return_percent) DESC, ticker, date) AS place,
       ticker, date, daily_return_percent, close, volume,
       if(daily_return_percent > 0, 'Gain', 'Loss') AS direction
FROM (${enrich_bars})
WHERE daily_return_percent IS NOT NULL
QUALIFY place <= 10

-- Unbroken runs of bars in one RSI zone.
WITH zoned AS (SELECT *, ${rsi_zone} AS zone FROM (${enrich_bars})), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker ORDER BY date)
               - row_number() OVER (PARTITION BY ticker, zone ORDER BY date) AS run,
           max(date) OVER (PARTITION BY ticker) AS last_date
    FROM zoned
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS bars,
       if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi,
       max(date) = last_date AS ongoing
FROM numbered
WHERE zone IS NOT NULL
GROUP BY ticker, zone, run, last_date

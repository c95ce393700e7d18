-- Summed returns and mean volume per ticker and month, in whole-number arithmetic.
WITH sums AS (
    SELECT ticker, strftime(date, '%Y-%m') AS month, count(*) AS trading_days,
           sum(round(daily_return_percent * 1e4)::HUGEINT) AS units,
           sum(volume) AS traded,
           nullif(count(volume), 0) AS n
    FROM (${enrich_bars})
    GROUP BY ALL
)
SELECT ticker, month,
       sign(units) * ((abs(units) + 50) // 100) / 1e2 AS monthly_return_percent,
       trading_days,
       sign(traded) * ((abs(traded) + 5000 * n) // (10000 * n)) / 1e2 AS avg_daily_volume_millions
FROM sums

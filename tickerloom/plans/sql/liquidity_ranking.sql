-- Tickers placed by average volume.
SELECT ticker, avg_volume, trading_days,
       sign(avg_volume) * ((abs(avg_volume::HUGEINT) + 5000) // 10000) / 1e2 AS avg_volume_millions,
       row_number() OVER (ORDER BY avg_volume DESC NULLS LAST, ticker) AS place
FROM (${performance_summary})

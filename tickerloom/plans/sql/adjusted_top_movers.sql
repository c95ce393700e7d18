-- The 20 largest absolute returns of adjusted closes, without non-positive closes and bad prices.
WITH series AS (
    SELECT 0 AS scope, ticker, date, high, low, adjusted_close AS close, volume
    FROM (${extract_bars}) JOIN (${adjusted_closes}) USING (ticker, date)
    ANTI JOIN (SELECT * FROM (${price_jumps}) WHERE cause = 'bad_price') USING (ticker, date)
    WHERE adjusted_close > 0
)
SELECT ticker, date, daily_return_percent, close AS adjusted_close, volume,
       row_number() OVER (ORDER BY abs(daily_return_percent) DESC NULLS LAST, ticker, date) AS place
FROM (${series_indicators})
QUALIFY place <= 20

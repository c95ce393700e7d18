-- Each ticker traded on each strategy's signals, one bar after they appear.
WITH signalled AS (
    SELECT ticker, date, adjusted_close AS price, unnest(['trend', 'rsi']) AS strategy,
           unnest([CASE WHEN ma_7 > ma_30 THEN 1 WHEN ma_7 < ma_30 THEN 0 END,
                   CASE WHEN rsi_14 < 30 THEN 1 WHEN rsi_14 > 70 THEN 0 END]) AS wanted
    FROM (${enrich_bars}) AS enriched JOIN (${adjusted_closes}) USING (ticker, date)
    WHERE enriched.close > 0
), positions AS (
    SELECT *, coalesce(lag(wanted IGNORE NULLS) OVER (PARTITION BY ticker, strategy ORDER BY date), 0) AS held
    FROM signalled
), deals AS (
    SELECT * FROM positions QUALIFY held <> lag(held, 1, 0) OVER (PARTITION BY ticker, strategy ORDER BY date)
), purchases AS (
    SELECT ticker, strategy, price AS paid, lead(price) OVER (PARTITION BY ticker, strategy ORDER BY date) AS got
    FROM deals QUALIFY held = 1
), ends AS (
    SELECT ticker, strategy, first(price ORDER BY date) AS first_price, last(price ORDER BY date) AS last_price
    FROM signalled GROUP BY ALL
)
SELECT ticker, strategy, count(paid) AS trades, count(*) FILTER (got > paid) AS winning_trades,
       count(paid) > count(got) AS still_holding,
       100 * coalesce(product(coalesce(got, last_price) / paid), 1) AS final_value,
       100 * last_price / first_price AS hold_value
FROM ends LEFT JOIN purchases USING (ticker, strategy)
GROUP BY ticker, strategy, first_price, last_price

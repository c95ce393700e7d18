-- The summary rolled up by exchange and sector.
WITH members AS (
    SELECT ticker, cumulative_return_percent AS gain, volatility_30d_percent AS risk,
           coalesce(exchange_code, 'UNKNOWN') AS venue, coalesce(sector, 'UNKNOWN') AS trade
    FROM (${performance_summary}) LEFT JOIN listings USING (ticker)
)
SELECT ['exchange_sector', 'exchange', 'sector', 'market'][grouping(venue, trade) + 1] AS grain,
       coalesce(venue, 'ALL') AS exchange_code,
       coalesce(trade, 'ALL') AS sector,
       count(*) AS tickers,
       count(*) FILTER (gain > 0) AS gainers,
       median(gain) AS median_return_percent,
       median(risk) AS median_volatility_percent,
       first(ticker ORDER BY gain DESC, ticker) FILTER (gain IS NOT NULL) AS top_performer,
       last(ticker ORDER BY gain DESC, ticker) FILTER (gain IS NOT NULL) AS worst_performer
FROM members
GROUP BY CUBE (venue, trade)
HAVING count(*) > 0

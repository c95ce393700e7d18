-- The tickers with at least 60 bars.
SELECT ticker FROM price_bars GROUP BY ticker HAVING count(DISTINCT bar_time) >= 60

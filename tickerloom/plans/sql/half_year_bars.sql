-- The clean bars of the last six months.
SELECT * FROM (${extract_bars}) WHERE date::DATE > (${latest_day}) - INTERVAL 6 MONTH

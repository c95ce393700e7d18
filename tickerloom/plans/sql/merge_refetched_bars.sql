-- Each bar from the first row of the newest fetch that delivered it.
SELECT ticker, date, open, high, low, close, volume, fetch_id, seq
FROM (${deliveries})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_id DESC, seq) = 1

-- The clean bars of each watchlist's tickers within its period.
WITH spans AS (
    SELECT watchlist_id, months, coalesce(as_of, (${latest_day})) AS last_day
    FROM watchlists JOIN (${period_lengths}) AS lengths ON lengths.period = coalesce(watchlists.period, '6mo')
)
SELECT watchlist_id, ticker, date, list_position, open, high, low, close, volume
FROM (${watchlist_entries}) JOIN spans USING (watchlist_id) JOIN (${extract_bars}) USING (ticker)
WHERE date::DATE > last_day - to_months(months) AND date::DATE <= last_day

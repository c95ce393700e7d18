-- The name under which SQL finds each ticker's column in its watchlist's sheets.
WITH placed AS (
    SELECT watchlist_id, ticker, row_number() OVER (PARTITION BY watchlist_id ORDER BY list_position)::INT AS place,
           lower(upper(ticker)) AS folded
    FROM (SELECT DISTINCT watchlist_id, ticker, list_position FROM (${watchlist_bars}))
)
SELECT watchlist_id, ticker, place,
       if(
           count(*) OVER (PARTITION BY watchlist_id, folded) > 1
           OR folded IN ('', 'date', 'ticker') OR regexp_matches(ticker, '__\d+\z'),
           ticker || '__' || place,
           ticker
       ) AS column_name
FROM placed

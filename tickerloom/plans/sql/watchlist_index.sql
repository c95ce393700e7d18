-- The mean growth of each watchlist's members on each of its days.
WITH bars AS (SELECT *, date::DATE AS utc_day FROM (${watchlist_bars}) WHERE close > 0),
members AS (SELECT watchlist_id, ticker, arg_min(close, date) AS base FROM bars GROUP BY ALL),
daily AS (SELECT watchlist_id, ticker, utc_day, arg_max(close, date) AS close FROM bars GROUP BY ALL),
grown AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY watchlist_id, ticker ORDER BY utc_day) / base AS growth
    FROM (SELECT DISTINCT watchlist_id, utc_day FROM bars)
    JOIN members USING (watchlist_id)
    LEFT JOIN daily USING (watchlist_id, ticker, utc_day)
)
SELECT watchlist_id, utc_day, 100 * avg(coalesce(growth, 1)) AS index_level, count(*) AS members,
       count(close) AS members_traded
FROM grown
GROUP BY ALL

-- Each watchlist's daily loss, against the worst twentieth of its earlier ones.
WITH prices AS (
    SELECT watchlist_id, ticker, date::DATE AS utc_day, last(adjusted_close ORDER BY date) AS price
    FROM (${watchlist_bars}) AS listed JOIN (${adjusted_closes}) USING (ticker, date)
    WHERE listed.close > 0
    GROUP BY ALL
), grid AS (
    SELECT *, price / lag(price IGNORE NULLS) OVER (PARTITION BY watchlist_id, ticker ORDER BY utc_day) - 1 AS gain
    FROM (SELECT DISTINCT watchlist_id, ticker FROM prices)
    JOIN (SELECT DISTINCT watchlist_id, utc_day FROM prices) USING (watchlist_id)
    LEFT JOIN prices USING (watchlist_id, ticker, utc_day)
), losses AS (
    SELECT watchlist_id, utc_day, -100 * avg(coalesce(gain, 0)) AS loss_percent
    FROM grid GROUP BY watchlist_id, utc_day
    QUALIFY row_number() OVER (PARTITION BY watchlist_id ORDER BY utc_day) > 1
), pasts AS (
    SELECT today.watchlist_id, today.utc_day, today.loss_percent, count(*) AS observations,
           list(past.loss_percent ORDER BY past.loss_percent DESC) AS worst_first
    FROM losses AS today JOIN losses AS past ON past.watchlist_id = today.watchlist_id AND past.utc_day < today.utc_day
    GROUP BY ALL
)
SELECT watchlist_id, utc_day, observations, loss_percent,
       worst_first[(observations + 19) // 20] AS var_percent,
       list_avg(worst_first[1:(observations + 19) // 20]) AS shortfall_percent,
       loss_percent > var_percent AS breached
FROM pasts
WHERE observations >= 30

-- Each month's five groups by six-month return, and what they returned in the month after.
WITH prices AS (
    SELECT ticker, date_trunc('month', date)::DATE AS start, arg_max(adjusted_close, date) AS price
    FROM (${adjusted_closes}) WHERE adjusted_close > 0 GROUP BY ALL
), changes AS (
    SELECT own.ticker, own.start, round_even((own.price / earlier.price - 1) * 100 * 1e4, 0) + 0.0 AS past,
           coalesce((later.price / own.price - 1) * 100, 0) AS next_return
    FROM prices AS own
    JOIN prices AS earlier ON earlier.ticker = own.ticker AND earlier.start = own.start - INTERVAL 6 MONTH
    LEFT JOIN prices AS later ON later.ticker = own.ticker AND later.start = own.start + INTERVAL 1 MONTH
    WHERE own.start < (SELECT max(start) FROM prices)
), sorted AS (
    SELECT *, count(*) OVER (PARTITION BY start) AS size,
           (5 * (row_number() OVER (PARTITION BY start ORDER BY past DESC, ticker) - 1) // size + 1)::INT AS quintile
    FROM changes
    QUALIFY size >= 5
), held AS (
    SELECT own.start, own.quintile, count(*) AS members, count(*) - count(earlier.ticker) AS entered,
           avg(own.next_return) AS next_return_percent
    FROM sorted AS own
    LEFT JOIN sorted AS earlier
        ON (earlier.ticker, earlier.quintile) = (own.ticker, own.quintile)
        AND earlier.start = own.start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT strftime(start, '%Y-%m') AS month, * EXCLUDE (start),
       100 * product(1 + next_return_percent / 100) OVER (PARTITION BY quintile ORDER BY start) AS index_level
FROM held

-- Every ticker of `series` on every date of its scope, with carried closes and their returns.
WITH calendar AS (
    SELECT *, row_number() OVER (PARTITION BY scope ORDER BY date DESC) <= 30 AS is_recent
    FROM (SELECT DISTINCT scope, date FROM series)
), filled AS (
    SELECT scope, ticker, date, is_recent, coalesce(present, false) AS has_bar,
           last_value(close IGNORE NULLS) OVER (PARTITION BY scope, ticker ORDER BY date) AS filled_close
    FROM calendar
    JOIN (SELECT DISTINCT scope, ticker FROM series) USING (scope)
    LEFT JOIN (SELECT *, true AS present FROM series) USING (scope, ticker, date)
)
SELECT *,
       filled_close / nullif(lag(filled_close) OVER (PARTITION BY scope, ticker ORDER BY date), 0) - 1
           AS aligned_return
FROM filled

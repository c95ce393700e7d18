-- Least squares of each ticker's returns on the median return of their days.
WITH moves AS (
    SELECT ticker, daily_return_percent AS y, median(daily_return_percent) OVER (PARTITION BY date::DATE) AS x
    FROM (${enrich_bars})
    WHERE daily_return_percent IS NOT NULL
)
SELECT ticker, count(*) AS observations,
       CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_intercept(y, x), min(y)) END AS alpha,
       CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS beta,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM moves
GROUP BY ticker
HAVING count(*) >= 30

-- Bad prices, and consecutive positive closes that differ by a factor of 1.4 or more, with the likely cause.
WITH neighbours AS (
    SELECT *,
           greatest(least(row_number() OVER ordered - 2, count(*) OVER whole - 4), 1) AS first_near,
           (list(adjusted_close) OVER whole)[first_near:first_near + 4] AS near
    FROM (${adjusted_closes})
    WHERE close > 0
    WINDOW ordered AS (PARTITION BY ticker ORDER BY date),
           whole AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), judged AS (
    SELECT *,
           2 * greatest(len([other FOR other IN near IF adjusted_close >= other * 1.4]),
                        len([other FOR other IN near IF other >= adjusted_close * 1.4])) > len(near)
           AND len([n FOR n IN range(1, len(near)) IF abs(ln(near[n + 1] / near[n])) >= ln(1.4)]) > 0 AS is_bad
    FROM neighbours
), steps AS (
    SELECT *,
           lag(close) OVER ordered AS previous_close,
           lag(adjusted_close) OVER ordered AS one_back,
           lag(is_bad) OVER ordered AS after_bad,
           lag(CASE WHEN NOT is_bad THEN adjusted_close END IGNORE NULLS) OVER ordered AS last_sound
    FROM judged
    WINDOW ordered AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, previous_close, close,
       CASE WHEN is_bad THEN 'bad_price'
            WHEN abs(ln(adjusted_close / one_back)) < ln(1.4) THEN 'corporate_action'
            WHEN after_bad AND coalesce(abs(ln(adjusted_close / last_sound)) < ln(1.4), true) THEN 'recovery'
            ELSE 'unexplained'
       END AS cause
FROM steps
WHERE is_bad OR abs(ln(close / previous_close)) >= ln(1.4)

-- How widely, how long and with what each extra field is used.
SELECT source, field, count(*) AS bars, count(DISTINCT ticker) AS tickers, count(value) AS filled,
       count(*) FILTER (
           regexp_full_match(value, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?\s*')
           AND isfinite(try_cast(value AS DOUBLE))
       ) AS numbers,
       min(date) AS first_date, max(date) AS last_date
FROM (${bar_extra_fields})
GROUP BY ALL

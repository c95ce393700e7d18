-- Weekly and monthly bars with their returns.
WITH longer AS (
    SELECT grain, ticker, date_trunc(grain, date)::DATE AS period_start,
           arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
           try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM (${extract_bars}))
    GROUP BY ALL
)
SELECT *, (close / nullif(last_value(close IGNORE NULLS) OVER earlier, 0) - 1) * 100 AS return_percent
FROM longer
WINDOW earlier AS (
    PARTITION BY grain, ticker ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)

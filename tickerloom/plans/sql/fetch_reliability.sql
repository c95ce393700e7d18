-- The outcome of each UTC day's calls.
WITH calls AS (SELECT *, called_at::DATE AS call_day FROM (${distinct_calls})),
delivered AS (SELECT fetch_id, count(DISTINCT seq) AS n FROM price_bars GROUP BY ALL),
errors AS (
    SELECT call_day, error_kind AS top_error
    FROM calls
    WHERE status = 'error' AND error_kind IS NOT NULL
    GROUP BY call_day, error_kind
    QUALIFY row_number() OVER (PARTITION BY call_day ORDER BY count(*) DESC, error_kind) = 1
)
SELECT call_day,
       count(*) AS calls,
       count(*) FILTER (status = 'ok') AS ok_calls,
       count(*) FILTER (status = 'empty') AS empty_calls,
       count(*) FILTER (status = 'error') AS error_calls,
       count(DISTINCT ticker) AS tickers_requested,
       count(DISTINCT ticker) FILTER (status = 'ok') AS tickers_fetched,
       coalesce(sum(n), 0)::BIGINT AS rows_delivered,
       top_error
FROM calls LEFT JOIN delivered USING (fetch_id) LEFT JOIN errors USING (call_day)
GROUP BY ALL

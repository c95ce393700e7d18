-- Each ticker's failed calls, grouped wherever they are at most 30 minutes apart.
WITH spaced AS (
    SELECT *, called_at > lag(called_at) OVER (PARTITION BY ticker ORDER BY called_at) + INTERVAL 30 MINUTE AS breaks
    FROM (${distinct_calls})
    WHERE status = 'error'
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY ticker ORDER BY called_at) AS burst FROM spaced
)
SELECT ticker, min(called_at) AS first_failure, max(called_at) AS last_failure, count(*) AS failures,
       last(error_kind ORDER BY called_at, fetch_id) AS last_error_kind
FROM numbered
GROUP BY ticker, burst

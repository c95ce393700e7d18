-- The rows that landed within an hour of each successful call.
SELECT calls.fetch_id, calls.ticker, called_at, count(seq) AS on_time_rows, max(date) AS newest_date,
       count(seq) = 0 AS overdue
FROM (${distinct_calls}) AS calls
LEFT JOIN (${deliveries}) AS landed
    ON landed.fetch_id = calls.fetch_id AND landed_at BETWEEN called_at AND called_at + INTERVAL 1 HOUR
WHERE status = 'ok'
GROUP BY ALL

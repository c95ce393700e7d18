-- Every call to the provider once, with its time in UTC.
SELECT DISTINCT fetch_id, ticker, make_timestamp(epoch_us(called_at)) AS called_at, status, error_kind
FROM fetch_calls

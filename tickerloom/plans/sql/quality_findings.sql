-- One row for each bar and failed basic check.
WITH found AS (
    SELECT *, unnest([
        CASE WHEN open IS NULL THEN 'null_open' END,
        CASE WHEN high IS NULL THEN 'null_high' END,
        CASE WHEN low IS NULL THEN 'null_low' END,
        CASE WHEN close IS NULL THEN 'null_close' END,
        CASE WHEN volume IS NULL THEN 'null_volume' END,
        CASE WHEN open <= 0 OR close <= 0 THEN 'bad_price' END,
        CASE WHEN volume = 0 THEN 'zero_volume' END
    ]) AS finding
    FROM (${extract_bars})
)
SELECT ticker, date, finding, open, high, low, close, volume FROM found WHERE finding IS NOT NULL

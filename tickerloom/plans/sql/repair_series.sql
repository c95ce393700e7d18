-- One bar per ticker and trading day: the first sound delivery, or else the last sound close.
WITH delivered AS (
    SELECT *, timezone(time_zone, make_timestamptz(epoch_us(date)))::DATE AS trading_day,
           low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high AS sound
    FROM (${deliveries}) JOIN listings USING (ticker) JOIN (${exchange_zones}) USING (exchange_code)
), days AS (
    SELECT ticker, exchange_code, trading_day, count(*) AS deliveries, min(seq) AS first_seq,
           arg_min(volume, seq) FILTER (volume > 0) AS volume
    FROM delivered GROUP BY ALL
), chosen AS (
    SELECT ticker, trading_day, open, high, low, close, seq FROM delivered WHERE sound
    QUALIFY row_number() OVER (PARTITION BY ticker, trading_day ORDER BY seq) = 1
), spans AS (
    SELECT ticker, exchange_code, min(trading_day) AS first_day, max(trading_day) AS last_day FROM days GROUP BY ALL
), expected AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trading_day) AS carried
    FROM spans
    JOIN (SELECT DISTINCT * FROM trading_calendar) USING (exchange_code)
    LEFT JOIN days USING (ticker, exchange_code, trading_day)
    LEFT JOIN chosen USING (ticker, trading_day)
    WHERE trading_day BETWEEN first_day AND last_day
)
SELECT ticker, trading_day, coalesce(open, carried) AS open, coalesce(high, carried) AS high,
       coalesce(low, carried) AS low, carried AS close, volume, seq, coalesce(deliveries, 0) AS deliveries,
       CASE WHEN seq = first_seq THEN 'kept'
            WHEN seq IS NOT NULL THEN 'replaced'
            WHEN carried IS NOT NULL THEN 'carried'
            ELSE 'unrepaired'
       END AS outcome
FROM expected

-- Every accepted feed message once, as a bar in UTC.
WITH objects AS (
    SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END AS bar FROM bar_messages
), fields AS (
    SELECT message_id,
           bar ->> 'ticker' AS ticker,
           try_strptime(bar ->> 'date', '%Y-%m-%d %H:%M:%S') AS local_time,
           coalesce(bar ->> 'tz', 'UTC') AS zone_name,
           [bar ->> 'open', bar ->> 'high', bar ->> 'low', bar ->> 'close', bar ->> 'volume'] AS texts
    FROM objects
    WHERE json_type(bar, 'ticker') = 'VARCHAR'
      AND regexp_full_match(bar ->> 'date', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
), readings AS (
    -- A local time read with the offset of the day before: right for ambiguous times, if it maps back.
    SELECT fields.*, known.name AS known_zone,
           make_timestamptz(epoch_us(timezone(known.name, local_time - INTERVAL 1 DAY)) + 86400000000) AS early
    FROM fields JOIN pg_timezone_names() AS known ON known.name = zone_name
    WHERE ticker <> '' AND local_time IS NOT NULL
)
SELECT ticker,
       make_timestamp(epoch_us(
           if(timezone(known_zone, early) = local_time, early, timezone(known_zone, local_time))
       )) AS date,
       numbers.*, message_id
FROM readings, LATERAL (${parsed_numbers}) AS numbers

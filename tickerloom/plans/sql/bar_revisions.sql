-- The bars that were delivered in more than one version.
WITH versioned AS (
    SELECT *, [open + 0.0, high + 0.0, low + 0.0, close + 0.0]::VARCHAR || [volume]::VARCHAR AS version
    FROM (${deliveries})
), stepped AS (
    SELECT *, version <> lag(version) OVER (PARTITION BY ticker, date ORDER BY seq) AS changed FROM versioned
)
SELECT ticker, date,
       count(*) AS deliveries,
       count(DISTINCT version) AS versions,
       count(*) FILTER (changed) AS changes,
       first(close ORDER BY seq) AS first_close,
       last(close ORDER BY seq) AS last_close,
       first(volume ORDER BY seq) AS first_volume,
       last(volume ORDER BY seq) AS last_volume
FROM stepped
GROUP BY ticker, date
HAVING count(DISTINCT version) > 1

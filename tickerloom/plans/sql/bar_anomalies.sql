-- Returns and volumes beyond five times the baseline of the 30 bars before.
WITH bars AS (${enrich_bars}), tested AS (
    SELECT ticker, date, 'return' AS kind, daily_return_percent AS observed FROM bars
    UNION ALL
    SELECT ticker, date, 'volume', volume::DOUBLE FROM bars
), framed AS (
    SELECT *,
           CASE WHEN kind = 'volume' THEN median(observed) OVER earlier
                WHEN min(observed) OVER earlier < max(observed) OVER earlier THEN stddev_samp(observed) OVER earlier
           END AS baseline
    FROM tested
    WINDOW earlier AS (PARTITION BY ticker, kind ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(observed) OVER earlier = 30
)
SELECT *, observed / baseline AS score FROM framed WHERE baseline > 0 AND abs(score) > 5

-- One row for each bar and broken consistency rule.
WITH framed AS (
    SELECT *, count(close) OVER five = 5 AND min(close) OVER five = max(close) OVER five AS stale
    FROM (${extract_bars})
    WINDOW five AS (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING)
), found AS (
    SELECT *, unnest([
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN high >= low AND (open > high OR open < low) THEN 'open_outside_range' END,
        CASE WHEN high >= low AND (close > high OR close < low) THEN 'close_outside_range' END,
        CASE WHEN high <= 0 OR low <= 0 THEN 'nonpositive_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN stale THEN 'stale_close' END
    ]) AS finding
    FROM framed
)
SELECT ticker, date, finding, open, high, low, close, volume FROM found WHERE finding IS NOT NULL

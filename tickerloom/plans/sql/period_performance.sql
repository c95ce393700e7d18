-- The summary of each trailing period.
WITH series AS (
    SELECT period AS scope, bars.*
    FROM (${extract_bars}) AS bars, (${period_lengths})
    WHERE date::DATE > (${latest_day}) - to_months(months)
)
SELECT * EXCLUDE (last_date) RENAME (scope AS period) FROM (${series_summary})

-- The files' and the feed's bars against the provider's, counted per ticker.
WITH provider AS (SELECT ticker, date, [open, high, low, close, volume] AS trusted FROM (${extract_bars})),
others AS (
    SELECT 'files' AS source, ticker, date, [open, high, low, close, volume] AS checked FROM (${ingest_bar_files})
    UNION ALL
    SELECT 'messages', ticker, date, [open, high, low, close, volume] FROM (${ingest_bar_messages})
), compared AS (
    SELECT *, list_bool_and([
        (checked[i] IS NULL AND trusted[i] IS NULL)
        OR coalesce(abs(checked[i] - trusted[i]) <= 1e-9 * greatest(abs(checked[i]), abs(trusted[i])), false)
        FOR i IN range(1, 6)
    ]) AS agrees
    FROM others LEFT JOIN provider USING (ticker, date)
), counts AS (
    SELECT source, ticker, min(date) AS first_date, max(date) AS last_date,
           count(*) AS source_bars,
           count(trusted) FILTER (agrees) AS matching,
           count(trusted) FILTER (NOT agrees) AS differing,
           count(*) - count(trusted) AS only_in_source
    FROM compared
    GROUP BY ALL
)
SELECT * EXCLUDE (first_date, last_date),
       (SELECT count(*) FROM provider WHERE ticker = counts.ticker AND date BETWEEN first_date AND last_date)
           - matching - differing AS only_in_provider
FROM counts

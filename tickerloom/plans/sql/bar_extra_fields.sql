-- Every other column of each bar's winning line, and every other field of each bar's winning message.
WITH winners AS (
    SELECT file_id, ticker, date, line FROM (${file_lines})
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_id, line_number) = 1
), cells AS (
    SELECT ticker, date, line, header, unnest(list_distinct(header)) AS field
    FROM winners JOIN (${file_layouts}) USING (file_id, ticker)
), members AS (
    SELECT ticker, date, payload, unnest(list_distinct(json_keys(payload))) AS field
    FROM (${ingest_bar_messages}) JOIN (SELECT DISTINCT message_id, payload FROM bar_messages) USING (message_id)
)
SELECT 'files' AS source, ticker, date, field,
       nullif(trim(string_split(line, ',')[list_position(header, field)], ' '), '') AS value
FROM cells
WHERE field NOT IN ('', 'date', 'open', 'high', 'low', 'close', 'volume')
UNION ALL
SELECT 'messages', ticker, date, field, payload ->> ('/' || replace(replace(field, '~', '~0'), '/', '~1'))
FROM members
WHERE field NOT IN ('', 'ticker', 'date', 'tz', 'open', 'high', 'low', 'close', 'volume')

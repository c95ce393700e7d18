-- Each downloaded file's non-empty lines, header and status.
WITH split AS (
    SELECT file_id, content, regexp_replace(file_name, '\.csv\z', '') AS ticker,
           [regexp_replace(line, '\r\z', '')
            FOR line IN string_split(regexp_replace(coalesce(content, ''), '\A\x{FEFF}', ''), chr(10))
            IF line NOT IN ('', chr(13))] AS lines
    FROM bar_files
), headed AS (SELECT *, [lower(trim(cell, ' ')) FOR cell IN string_split(lines[1], ',')] AS header FROM split)
SELECT *,
       CASE WHEN len(lines) = 0 THEN 'empty'
            WHEN list_has_all(header, ['date', 'open', 'high', 'low', 'close', 'volume']) THEN 'loaded'
            ELSE 'bad_header'
       END AS status
FROM headed

-- Each ticker and date from the earliest usable line of the earliest file.
SELECT ticker, date, open, high, low, close, volume, file_id
FROM (${file_lines})
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_id, line_number) = 1

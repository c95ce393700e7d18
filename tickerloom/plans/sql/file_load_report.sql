-- What became of each file and of its lines.
WITH lines AS (
    SELECT file_id, line_number, date,
           row_number() OVER (PARTITION BY ticker, date ORDER BY file_id, line_number) AS turn
    FROM (${file_lines})
)
SELECT file_id, ticker, status,
       count(line_number) AS data_lines,
       count(line_number) - count(date) AS rejected_lines,
       count(date) FILTER (turn > 1) AS duplicate_lines,
       count(date) FILTER (turn = 1) AS kept_lines,
       min(date) AS first_date,
       max(date) AS last_date
FROM (${file_layouts}) LEFT JOIN lines USING (file_id)
GROUP BY ALL

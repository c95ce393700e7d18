-- The data lines of the files that load. `date` is null on a rejected line.
WITH lines AS (
    SELECT file_id, ticker, header, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
    FROM (${file_layouts})
    WHERE status = 'loaded'
), split AS (
    SELECT *, [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells FROM lines WHERE line_number > 1
), picked AS (
    SELECT *,
           CASE WHEN len(cells) = len(header) THEN cells[list_position(header, 'date')] END AS stamp,
           [cells[list_position(header, wanted)] FOR wanted IN ['open', 'high', 'low', 'close', 'volume']] AS texts
    FROM split
)
SELECT file_id, line_number, line, len(cells) = len(header) AS is_complete, ticker,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(stamp AS TIMESTAMP)
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d')
            THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
       END AS date,
       numbers.*
FROM picked, LATERAL (${parsed_numbers}) AS numbers

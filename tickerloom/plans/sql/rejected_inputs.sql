-- Every rejected file, line and message with the first reason that applies.
WITH refused AS (
    SELECT DISTINCT message_id, payload, CASE WHEN json_valid(payload) THEN payload END AS bar
    FROM bar_messages
    WHERE message_id NOT IN (SELECT message_id FROM (${accepted_messages}))
)
SELECT 'files' AS source, file_id AS input_id, NULL::INTEGER AS line_number, status AS reason, content AS text
FROM (${file_layouts})
WHERE status <> 'loaded'
UNION ALL
SELECT 'files', file_id, line_number::INTEGER, if(is_complete, 'bad_date', 'wrong_field_count'), line
FROM (${file_lines})
WHERE date IS NULL
UNION ALL
SELECT 'messages', message_id, NULL,
       CASE WHEN json_type(bar) IS DISTINCT FROM 'OBJECT' THEN 'not_a_json_object'
            WHEN json_type(bar, 'ticker') IS DISTINCT FROM 'VARCHAR' OR (bar ->> 'ticker') = '' THEN 'bad_ticker'
            WHEN try_cast(bar ->> 'date' AS TIMESTAMP_S)::VARCHAR = (bar ->> 'date') THEN 'unknown_zone'
            ELSE 'bad_date'
       END,
       payload
FROM refused

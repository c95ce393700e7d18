-- Each bar from its lowest accepted message, with the number of messages that brought it.
SELECT *, count(*) OVER (PARTITION BY ticker, date) AS messages
FROM (${accepted_messages})
QUALIFY message_id = min(message_id) OVER (PARTITION BY ticker, date)

-- Each bar from its lowest accepted message.
SELECT * EXCLUDE (messages) FROM (${stream_ingest_messages})

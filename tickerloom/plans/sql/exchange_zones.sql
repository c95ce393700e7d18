-- The exchanges whose time zone is a known one.
SELECT exchange_code, known.name AS time_zone
FROM exchanges JOIN pg_timezone_names() AS known ON known.name = exchanges.time_zone

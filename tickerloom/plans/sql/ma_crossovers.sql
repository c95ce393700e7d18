-- The labelled bars whose trend differs from the one before.
SELECT * EXCLUDE (trend_signal),
       lag(trend_signal) OVER (PARTITION BY ticker ORDER BY date) AS previous_signal,
       trend_signal
FROM (${labelled_trends})
QUALIFY previous_signal <> trend_signal

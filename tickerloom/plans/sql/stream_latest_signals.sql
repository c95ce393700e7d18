-- Each ticker's latest feed bar with its signals.
SELECT ticker, date, close, daily_return_percent, ma_7, ma_30, rsi_14,
       ${rsi_label} AS rsi_signal,
       ${trend_label} AS trend_signal
FROM (${feed_indicators})
QUALIFY date = max(date) OVER (PARTITION BY ticker)

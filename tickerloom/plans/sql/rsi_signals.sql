-- Tickers placed by their latest RSI, with its label.
SELECT ticker, rsi_14, cumulative_return_percent, ${rsi_label} AS rsi_signal,
       row_number() OVER (ORDER BY rsi_14 DESC NULLS LAST, ticker) AS place
FROM (${performance_summary})

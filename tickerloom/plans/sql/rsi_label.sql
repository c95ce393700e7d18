-- An expression: the advice for the zone of `rsi_14`.
CASE ${rsi_zone}
    WHEN 'overbought' THEN 'Overbought - Possible Sell Signal'
    WHEN 'oversold' THEN 'Oversold - Possible Buy Signal'
    ELSE 'Neutral'
END

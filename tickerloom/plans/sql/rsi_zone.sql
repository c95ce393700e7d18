-- An expression: the zone of `rsi_14`, null between the bands.
CASE WHEN rsi_14 NOT BETWEEN 30 AND 70 THEN if(rsi_14 > 70, 'overbought', 'oversold') END

-- An expression: the trend that `ma_7` and `ma_30` show, null if either is.
['Bearish (MA7 < MA30)', 'Neutral', 'Bullish (MA7 > MA30)'][sign(ma_7 - ma_30) + 2]

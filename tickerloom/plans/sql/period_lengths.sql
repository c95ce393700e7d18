-- The periods that a run may ask for.
SELECT * FROM (VALUES ('1mo', 1), ('3mo', 3), ('6mo', 6), ('1y', 12), ('2y', 24)) AS lengths(period, months)

-- The five values of a bar from a list `texts`. Whatever is no finite number, or no whole volume, is null.
SELECT parsed[1] AS open, parsed[2] AS high, parsed[3] AS low, parsed[4] AS close,
       CASE WHEN parsed[5] = floor(parsed[5]) THEN try_cast(texts[5] AS BIGINT) END AS volume
FROM (
    SELECT [CASE WHEN isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END FOR cell IN texts]
        AS parsed
)

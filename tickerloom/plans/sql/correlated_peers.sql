-- Each established ticker's five closest peers.
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS place
FROM (${established_pairs})
QUALIFY place <= 5

-- Everything that each established ticker reaches by correlations of at least 0.7.
WITH RECURSIVE linked AS MATERIALIZED (SELECT * FROM (${established_pairs}) WHERE correlation >= 0.7), reach AS (
    SELECT ticker, ticker AS reached FROM (${established_tickers})
    UNION
    SELECT reach.ticker, peer FROM reach JOIN linked ON linked.ticker = reached
)
SELECT ticker, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM linked WHERE linked.ticker = reach.ticker) AS links
FROM reach
GROUP BY ticker

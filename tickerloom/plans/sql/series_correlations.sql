-- Pearson correlations for every ordered pair of tickers in a scope of `series`: overall and recently.
WITH aligned AS (${series_aligned}), paired AS (
    SELECT scope, a.is_recent, a.ticker AS ticker_a, b.ticker AS ticker_b,
           CASE WHEN b.aligned_return IS NOT NULL THEN a.aligned_return END AS x,
           CASE WHEN a.aligned_return IS NOT NULL THEN b.aligned_return END AS y
    FROM aligned AS a JOIN aligned AS b USING (scope, date)
)
SELECT scope, ticker_a, ticker_b,
       count(x) AS observations,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN round_even(corr(x, y) * 1e4, 0) / 1e4 + 0.0
       END AS correlation,
       count(x) FILTER (is_recent) AS recent_observations,
       CASE WHEN min(x) FILTER (is_recent) < max(x) FILTER (is_recent)
             AND min(y) FILTER (is_recent) < max(y) FILTER (is_recent)
            THEN round_even(corr(x, y) FILTER (is_recent) * 1e4, 0) / 1e4 + 0.0
       END AS recent_correlation
FROM paired
GROUP BY scope, ticker_a, ticker_b

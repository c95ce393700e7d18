-- Beta and correlation over the latest 30 bars shared with the benchmark.
WITH moves AS (
    SELECT ticker, date, daily_return_percent AS y FROM (${enrich_bars}) WHERE daily_return_percent IS NOT NULL
), framed AS (
    SELECT ticker, date,
           min(x) OVER thirty < max(x) OVER thirty AS x_varies,
           min(y) OVER thirty < max(y) OVER thirty AS y_varies,
           covar_samp(x, y) OVER thirty / var_samp(x) OVER thirty AS slope,
           corr(x, y) OVER thirty AS pearson
    FROM moves JOIN (SELECT date, y AS x FROM moves WHERE ticker = 'ZQINDX') USING (date)
    WINDOW thirty AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
    QUALIFY count(*) OVER thirty = 30
)
SELECT ticker, date,
       CASE WHEN x_varies THEN round_even(slope * 1e4, 0) / 1e4 + 0.0 END AS beta,
       CASE WHEN x_varies AND y_varies THEN round_even(pearson * 1e4, 0) / 1e4 + 0.0 END AS correlation
FROM framed

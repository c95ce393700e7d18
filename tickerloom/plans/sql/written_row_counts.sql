-- The rows of each table that a six-month market run exports.
SELECT unnest(['enriched', 'combined_prices', 'performance_summary', 'top_movers']) AS table_name,
       unnest([count(*), count(*), count(DISTINCT ticker), least(count(*), 20)]) AS row_count
FROM (${half_year_bars})

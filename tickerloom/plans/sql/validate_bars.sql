-- The basic checks per ticker, with the total of all.
WITH series AS (SELECT 0 AS scope, * FROM (${extract_bars}))
SELECT * EXCLUDE (scope),
       null_open + null_high + null_low + null_close + null_volume = 0 AS nulls_passed,
       bad_price_rows = 0 AS prices_passed,
       zero_volume_rows = 0 AS volume_passed,
       date_gaps = 0 AS gaps_passed,
       (sum(issues) OVER ())::BIGINT AS total_issues
FROM (${series_checks})

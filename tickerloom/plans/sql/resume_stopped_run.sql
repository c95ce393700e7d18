-- What the outputs of a run hold after one failed and one completed attempt.
SELECT ticker, trading_days AS enriched_rows, 1::BIGINT AS summary_rows, cumulative_return_percent, issues,
       1::BIGINT AS failed_attempts, 1::BIGINT AS completed_attempts
FROM (${performance_summary}) JOIN (${validate_bars}) USING (ticker)

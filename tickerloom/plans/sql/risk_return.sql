-- Tickers placed by return over volatility, with their risk quadrant.
WITH quadrants(calm, gaining, quadrant) AS (
    -- The label texts. A ticker that lacks either figure gets the last.
    VALUES (true, true, 'Low Risk / High Return'), (false, true, 'High Risk / High Return'),
           (true, false, 'Low Risk / Low Return'), (false, false, 'High Risk / Low Return')
), hundredths AS (
    SELECT ticker, cumulative_return_percent, volatility_30d_percent,
           round(cumulative_return_percent * 100)::HUGEINT AS gain,
           round(volatility_30d_percent * 100)::HUGEINT AS risk
    FROM (${performance_summary})
), rated AS (
    SELECT hundredths.* EXCLUDE (gain, risk),
           sign(gain) * ((200 * abs(gain) + risk) // nullif(2 * risk, 0)) / 1e2 AS sharpe_proxy,
           quadrant AS risk_category
    FROM hundredths JOIN quadrants
        ON calm = (gain + risk IS NOT NULL AND volatility_30d_percent < 20)
       AND gaining = (gain + risk IS NOT NULL AND gain > 0)
)
SELECT *, row_number() OVER (ORDER BY sharpe_proxy DESC NULLS LAST, ticker) AS place FROM rated

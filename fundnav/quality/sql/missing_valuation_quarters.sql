-- Every due quarter without a valuation, grouped by the valuation before it.
-- uses: current_transactions
WITH valuations AS (
    SELECT fund_name, transaction_date, reported_nav FROM current_transactions
    WHERE fund_name IS NOT NULL AND reported_nav IS NOT NULL AND transaction_date BETWEEN '1990-01-01' AND '2024-12-31'
), quarters AS (
    SELECT q::DATE AS first_day, last_day(q + INTERVAL 2 MONTH) AS last_day
    FROM generate_series(DATE '1990-01-01', DATE '2024-10-01', INTERVAL 3 MONTH) AS t(q)
), unvalued AS (
    SELECT fund_name, last_day, max(transaction_date) AS valued_on, arg_max(reported_nav, transaction_date) AS amount
    FROM valuations JOIN quarters ON transaction_date <= last_day
    GROUP BY fund_name, first_day, last_day
    HAVING valued_on < first_day
)
SELECT fund_name, min(last_day) AS first_missing_quarter_end, max(last_day) AS last_missing_quarter_end,
       count(*)::INT AS quarters_missing, max(last_day) = '2024-12-31' AS is_open, amount AS last_valuation
FROM unvalued
GROUP BY fund_name, valued_on, amount

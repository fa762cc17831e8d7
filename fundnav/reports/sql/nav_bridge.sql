-- The cashflows between each two successive valuations.
-- uses: current_transactions
WITH periods AS (
    SELECT fund_name, transaction_date AS closing_date, reported_nav AS closing_valuation,
           lag(transaction_date) OVER fund AS opening_date, lag(reported_nav) OVER fund AS opening_valuation
    FROM current_transactions
    WHERE fund_name IS NOT NULL AND transaction_date IS NOT NULL AND reported_nav IS NOT NULL
    WINDOW fund AS (PARTITION BY fund_name ORDER BY transaction_date)
    QUALIFY opening_date IS NOT NULL
)
SELECT p.fund_name, closing_date, opening_date, opening_valuation, coalesce(sum(call_amount), 0)::DECIMAL(20, 2) AS calls,
       coalesce(sum(distribution_amount), 0)::DECIMAL(20, 2) AS distributions,
       (closing_valuation - calls - distributions - opening_valuation)::DECIMAL(38, 2) AS revaluation, closing_valuation
FROM periods p LEFT JOIN current_transactions t
  ON t.fund_name = p.fund_name AND transaction_date >= opening_date AND transaction_date < closing_date
GROUP BY p.fund_name, closing_date, opening_date, opening_valuation, closing_valuation

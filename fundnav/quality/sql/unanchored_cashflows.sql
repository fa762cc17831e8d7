-- The cashflows that no valuation precedes.
-- uses: current_transactions
SELECT fund_name, transaction_type, transaction_date, transaction_amount,
       min(transaction_date) FILTER (transaction_type = 'Valuation') OVER (PARTITION BY fund_name) AS first_valuation_date,
       (first_valuation_date - transaction_date)::INT AS days_early
FROM current_transactions
WHERE fund_name IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
QUALIFY transaction_type IN ('Call', 'Distribution') AND (transaction_date >= first_valuation_date) IS NOT TRUE

-- Fund NAV, rebuilt in full from the snapshot and all deliveries.
-- uses: merge_fund_transactions
WITH events AS (
    SELECT fund_name, transaction_date AS day, transaction_type = 'Valuation' AS is_valuation, transaction_amount AS amount
    FROM merge_fund_transactions
    WHERE is_latest_restatement AND transaction_type IN ('Valuation', 'Call', 'Distribution')
), anchored AS (
    SELECT d.fund_name, d.day AS report_date, max(v.day) AS valuation_date, arg_max(v.amount, v.day) AS valuation_amount
    FROM events d JOIN events v ON v.fund_name = d.fund_name AND v.day <= d.day AND v.is_valuation AND v.amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, (valuation_amount + (
    SELECT coalesce(sum(amount), 0) FROM events f
    WHERE f.fund_name = a.fund_name AND NOT f.is_valuation AND f.day BETWEEN a.valuation_date AND a.report_date
))::DECIMAL(20, 2) AS nav
FROM anchored a

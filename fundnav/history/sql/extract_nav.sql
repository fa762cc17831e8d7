-- Fund NAV from each extract on its own.
-- uses: extract_figures
WITH anchored AS (
    SELECT extracted_at, fund_name, d.transaction_date AS report_date, max(v.transaction_date) AS valuation_date,
           arg_max(v.amount, v.transaction_date) AS valuation
    FROM extract_figures d JOIN extract_figures v USING (extracted_at, fund_name)
    WHERE d.transaction_type IN ('Valuation', 'Call', 'Distribution')
      AND v.transaction_type = 'Valuation' AND v.amount IS NOT NULL AND v.transaction_date <= d.transaction_date
    GROUP BY ALL
)
SELECT * EXCLUDE valuation, (valuation + (
    SELECT coalesce(sum(amount), 0) FROM extract_figures f
    WHERE f.extracted_at = a.extracted_at AND f.fund_name = a.fund_name AND f.transaction_type IN ('Call', 'Distribution')
      AND f.transaction_date BETWEEN a.valuation_date AND a.report_date
))::DECIMAL(20, 2) AS nav
FROM anchored a

-- Method 1, rebuilt in full from the snapshots and all deliveries.
-- uses: merge_fund_transactions, merge_company_valuations
WITH sizes AS (
    SELECT fund_name,
           round(any_value(fund_size ORDER BY extracted_at DESC NULLS LAST, record_id DESC, fund_size DESC))
               ::DECIMAL(18, 0) AS fund_size
    FROM (FROM fund_data UNION ALL BY NAME FROM fund_deltas)
    GROUP BY fund_name
), terms AS (
    SELECT fund_name, company_id, transaction_date AS report_date, gross_holding_value AS company_valuation, fund_size, (
        SELECT coalesce(sum(t.transaction_amount), 0) FROM merge_fund_transactions t
        WHERE t.is_latest_restatement AND t.transaction_type = 'Commitment'
          AND t.fund_name = v.fund_name AND t.transaction_date <= v.transaction_date
    )::DECIMAL(20, 2) AS cumulative_commitment_amount
    FROM merge_company_valuations v JOIN sizes USING (fund_name)
    WHERE is_latest_restatement AND transaction_type = 'Valuation' AND transaction_date IS NOT NULL
), fractions AS (
    SELECT *, company_valuation::HUGEINT * (cumulative_commitment_amount * 1000000)::HUGEINT AS n,
           nullif(fund_size, 0)::HUGEINT AS d
    FROM terms
)
SELECT * EXCLUDE (n, d),
       ((2 * abs(n) + abs(d)) // (2 * abs(d)) * sign(n) * sign(d))::DECIMAL(38, 0) * 0.000001 AS investor_company_nav
FROM fractions

-- Method 1. DuckDB divides decimals as doubles, so the rounding is done in whole millionths.
-- uses: current_holdings, current_transactions, dim_fund
WITH terms AS (
    SELECT h.*, d.fund_size, (
        SELECT coalesce(sum(t.commitment_amount), 0) FROM current_transactions t
        WHERE t.fund_name = h.fund_name AND t.transaction_date <= h.report_date
    ) AS committed
    FROM current_holdings h JOIN dim_fund d USING (fund_name)
), fractions AS (
    SELECT *, company_valuation::HUGEINT * (committed * 1000000)::HUGEINT AS n, nullif(fund_size, 0)::HUGEINT AS d
    FROM terms
)
SELECT company_nav_key, fund_key, company_key, fund_name, company_id, company_name, report_date_key, report_date,
       fund_size, committed::DECIMAL(20, 2) AS cumulative_commitment_amount, committed::DOUBLE / d AS ownership_pct,
       company_valuation,
       ((2 * abs(n) + abs(d)) // (2 * abs(d)) * sign(n) * sign(d))::DECIMAL(38, 0) * 0.000001 AS investor_company_nav,
       committed = 0 AS is_pre_commitment_valuation
FROM fractions

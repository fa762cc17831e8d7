-- Method 1 again, with the size that was known on each date.
-- uses: fct_company_nav, fund_history_scd2
WITH sized AS (
    SELECT *, (
        SELECT h.fund_size FROM fund_history_scd2 h
        WHERE h.fund_name = c.fund_name AND (version = 1 OR make_timestamp(epoch_us(valid_from))::DATE <= c.report_date)
        ORDER BY version DESC LIMIT 1
    ) AS historic_fund_size
    FROM fct_company_nav c SEMI JOIN fund_history_scd2 USING (fund_name)
), fractions AS (
    SELECT *, company_valuation::HUGEINT * (cumulative_commitment_amount * 1000000)::HUGEINT AS n,
           nullif(historic_fund_size, 0)::HUGEINT AS d
    FROM sized
)
SELECT fund_name, company_id, report_date, fund_size AS latest_fund_size, historic_fund_size, investor_company_nav,
       ((2 * abs(n) + abs(d)) // (2 * abs(d)) * sign(n) * sign(d))::DECIMAL(38, 0) * 0.000001 AS historic_company_nav,
       investor_company_nav - historic_company_nav AS distortion
FROM fractions

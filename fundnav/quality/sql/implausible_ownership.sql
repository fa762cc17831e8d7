-- The fund sizes that give no ownership, or all of the fund.
-- uses: stg_fund_data, current_transactions
SELECT fund_name, fund_size, commitment_amount,
       CASE WHEN fund_size IS NULL THEN 'missing_size'
            WHEN fund_size <= 0 THEN 'zero_or_negative_size'
            WHEN commitment_amount <= 0 THEN 'no_commitment'
            WHEN commitment_amount >= fund_size THEN 'whole_fund_or_more' END AS problem
FROM (SELECT DISTINCT fund_name, fund_size FROM stg_fund_data)
JOIN (
    SELECT fund_name, coalesce(sum(commitment_amount), 0)::DECIMAL(20, 2) AS commitment_amount
    FROM current_transactions GROUP BY fund_name
) USING (fund_name)
WHERE problem IS NOT NULL

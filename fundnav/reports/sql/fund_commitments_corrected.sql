-- Commitments over all versions and over the current ones.
-- uses: fct_fund_transaction, undisputed_sizes
SELECT fund_name, everything::DECIMAL(20, 2) AS all_versions_amount, latest::DECIMAL(20, 2) AS commitment_amount,
       (everything - latest)::DECIMAL(20, 2) AS overstatement, latest::DOUBLE / size AS ownership_pct
FROM (
    SELECT fund_name, coalesce(sum(transaction_amount), 0) AS everything,
           coalesce(sum(transaction_amount) FILTER (is_latest_restatement), 0) AS latest
    FROM fct_fund_transaction WHERE transaction_type = 'Commitment' GROUP BY fund_name
) JOIN undisputed_sizes USING (fund_name)

-- The current version of each fund figure.
-- uses: fct_fund_transaction
FROM fct_fund_transaction WHERE is_latest_restatement

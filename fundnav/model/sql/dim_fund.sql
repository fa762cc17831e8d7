-- Each variant of each fund.
-- uses: stg_fund_data
SELECT DISTINCT md5(strlen(fund_name) || ':' || fund_name) AS fund_key,
       fund_name, fund_size, fund_strategy, country, region,
       (sum(transaction_amount) FILTER (transaction_type = 'Commitment') OVER fund)::DECIMAL(20, 2) AS commitment_amount,
       commitment_amount::DOUBLE / nullif(fund_size, 0) AS ownership_pct,
       min(transaction_date) OVER fund AS first_transaction_date,
       max(transaction_date) OVER fund AS latest_transaction_date
FROM stg_fund_data
WHERE fund_name IS NOT NULL
WINDOW fund AS (PARTITION BY fund_name)

-- Each variant of each company.
-- uses: stg_company_data
SELECT DISTINCT md5(strlen(company_id::TEXT) || ':' || company_id) AS company_key,
       company_id, company_name, sector, country, region,
       company_name IS NOT DISTINCT FROM 'Other Assets' AS is_other_assets,
       count(DISTINCT fund_name) OVER company AS holding_fund_count,
       min(transaction_date) OVER company AS first_transaction_date,
       max(transaction_date) OVER company AS latest_transaction_date
FROM stg_company_data
WHERE company_id IS NOT NULL
WINDOW company AS (PARTITION BY company_id)

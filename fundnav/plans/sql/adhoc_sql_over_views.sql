-- The staged rows per country.
-- uses: stg_fund_data, stg_company_data
SELECT 'stg_fund_data' AS view_name, country, count(*) AS row_count, count(DISTINCT fund_name) AS fund_count,
       max(transaction_date) AS latest_transaction_date
FROM stg_fund_data GROUP BY country
UNION ALL
SELECT 'stg_company_data', country, count(*), count(DISTINCT fund_name), max(transaction_date)
FROM stg_company_data GROUP BY country

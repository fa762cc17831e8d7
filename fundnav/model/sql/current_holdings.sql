-- The current valuation of each fund, company and date.
-- uses: fct_company_valuations
SELECT md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN
           [fund_name, company_id::TEXT, transaction_date::TEXT]], '')) AS company_nav_key,
       fund_key, company_key, fund_name, company_id, company_name,
       transaction_date_key AS report_date_key, transaction_date AS report_date,
       gross_holding_value AS company_valuation
FROM fct_company_valuations
WHERE is_latest_restatement AND transaction_type = 'Valuation' AND fund_name IS NOT NULL AND transaction_date IS NOT NULL

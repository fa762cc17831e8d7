-- Each fund and real company that it has valued.
-- uses: real_company_rows
SELECT DISTINCT fund_name, company_id FROM real_company_rows WHERE transaction_type = 'Valuation' AND fund_name IS NOT NULL

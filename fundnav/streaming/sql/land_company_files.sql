-- The accepted lines of the company files.
-- uses: parsed_lines
SELECT file_name, line_number, extracted_at, fund_name, company_id, company_name, transaction_type, transaction_index,
       transaction_date, transaction_amount, sector, country, region
FROM parsed_lines
WHERE is_first_delivery AND NOT is_fund AND reason IS NULL

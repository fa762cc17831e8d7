-- The accepted lines of the fund files.
-- uses: parsed_lines
SELECT file_name, line_number, extracted_at, fund_name, fund_size, transaction_type, transaction_index,
       transaction_date, transaction_amount, sector, country, region
FROM parsed_lines
WHERE is_first_delivery AND is_fund AND reason IS NULL

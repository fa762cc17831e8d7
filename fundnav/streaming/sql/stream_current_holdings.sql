-- The newest plausible valuation of each holding.
SELECT DISTINCT ON (fund_name, company_id)
       fund_name, company_id, company_name, transaction_date AS valuation_date, transaction_index,
       round(transaction_amount)::DECIMAL(18, 0) AS gross_holding_value, record_id
FROM company_deltas
WHERE transaction_type = 'Valuation' AND fund_name IS NOT NULL AND company_id IS NOT NULL
  AND transaction_date BETWEEN '1990-01-01' AND make_timestamp(epoch_us(extracted_at))::DATE + 1
ORDER BY transaction_date DESC, transaction_index DESC NULLS LAST, extracted_at DESC, record_id DESC

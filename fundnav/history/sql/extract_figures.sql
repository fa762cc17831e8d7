-- The current version of each fund figure in each extract.
SELECT DISTINCT ON (extracted_at, fund_name, transaction_type, transaction_date)
       extracted_at, fund_name, transaction_type, transaction_date, transaction_index,
       round(transaction_amount, 2)::DECIMAL(18, 2) AS amount
FROM fund_extracts
ORDER BY transaction_index DESC NULLS LAST, amount DESC NULLS LAST

-- The cashflows and commitments with the wrong sign.
-- uses: stg_fund_data
SELECT fund_name, transaction_type, transaction_date, transaction_index, transaction_amount,
       if(transaction_type = 'Distribution', 'negative', 'positive') AS expected_sign
FROM stg_fund_data
WHERE transaction_type IN ('Commitment', 'Call', 'Distribution')
  AND sign(transaction_amount) <> if(transaction_type = 'Distribution', -1, 1)

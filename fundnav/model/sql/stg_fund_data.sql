-- The fund rows, typed and standardised.
SELECT fund_name, round(fund_size)::DECIMAL(18, 0) AS fund_size, transaction_type, transaction_index, transaction_date,
       strftime(transaction_date, '%Y%m%d')::INT AS transaction_date_key,
       round(transaction_amount, 2)::DECIMAL(18, 2) AS transaction_amount,
       sector AS fund_strategy,
       if(trim(country, ' ') ILIKE 'usa', 'United States', trim(country, ' ')) AS country,
       trim(region, ' ') AS region
FROM fund_data

-- The company rows with cents kept, USA matched in any case and blank sectors nulled.
SELECT fund_name, company_id, company_name, transaction_type, transaction_index, transaction_date,
       strftime(transaction_date, '%Y%m%d')::INT AS transaction_date_key,
       round(transaction_amount, 2)::DECIMAL(18, 2) AS transaction_amount,
       if(s IN ('', 'N/A'), NULL, s) AS sector,
       if(c IN ('', 'N/A'), NULL, if(c ILIKE 'usa', 'United States', c)) AS country,
       if(r IN ('', 'N/A'), NULL, r) AS region
FROM (SELECT *, trim(sector, ' ') AS s, trim(country, ' ') AS c, trim(region, ' ') AS r FROM company_data)

-- Each fund's size, if it has exactly one and that is not 0.
-- uses: stg_fund_data
SELECT fund_name, if(count(DISTINCT fund_size) = 1, nullif(max(fund_size), 0), NULL) AS size
FROM stg_fund_data
GROUP BY fund_name

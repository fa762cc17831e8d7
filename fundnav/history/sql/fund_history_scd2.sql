-- The fund history from all extracts at once.
WITH observed AS (
    FROM (
        SELECT DISTINCT fund_name, extracted_at, round(fund_size)::DECIMAL(18, 0) AS fund_size, sector AS fund_strategy,
               if(trim(country, ' ') ILIKE 'usa', 'United States', trim(country, ' ')) AS country, trim(region, ' ') AS region
        FROM fund_extracts WHERE fund_name IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY fund_name, extracted_at) = 1
), changes AS (
    FROM (SELECT *, [fund_size::TEXT, fund_strategy, country, region] AS state FROM observed)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY fund_name ORDER BY extracted_at)
)
SELECT fund_name, (row_number() OVER fund)::INT AS version, fund_size, fund_strategy, country, region,
       extracted_at AS valid_from, lead(extracted_at) OVER fund AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW fund AS (PARTITION BY fund_name ORDER BY extracted_at)

-- The company history from all extracts at once.
WITH observed AS (
    FROM (
        SELECT DISTINCT company_id, extracted_at, company_name, if(s = 'N/A', NULL, s) AS sector,
               if(c IN ('', 'N/A'), NULL, if(c = 'USA', 'United States', c)) AS country,
               if(r IN ('', 'N/A'), NULL, r) AS region
        FROM (SELECT *, trim(sector, ' ') AS s, trim(country, ' ') AS c, trim(region, ' ') AS r FROM company_extracts)
        WHERE company_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY company_id, extracted_at) = 1
), changes AS (
    FROM (SELECT *, [company_name, sector, country, region] AS state FROM observed)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY company_id ORDER BY extracted_at)
)
SELECT company_id, (row_number() OVER company)::INT AS version, company_name, sector, country, region,
       extracted_at AS valid_from, lead(extracted_at) OVER company AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW company AS (PARTITION BY company_id ORDER BY extracted_at)

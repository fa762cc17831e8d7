-- The attributes for which a fund or company has several values.
-- uses: stg_fund_data, stg_company_data
WITH cells AS (
    SELECT 'dim_fund' AS dimension, fund_name, NULL::BIGINT AS company_id,
           unnest(['fund_size', 'fund_strategy', 'country', 'region']) AS attribute,
           unnest([fund_size::TEXT, fund_strategy, country, region]) AS value
    FROM stg_fund_data WHERE fund_name IS NOT NULL
    UNION ALL
    SELECT 'dim_company', NULL, company_id,
           unnest(['company_name', 'sector', 'country', 'region']), unnest([company_name, sector, country, region])
    FROM stg_company_data WHERE company_id IS NOT NULL
)
SELECT dimension, fund_name, company_id, attribute, count(*) AS value_count, sum(n)::BIGINT AS row_count,
       (sum(n) - max(n))::BIGINT AS dissenting_rows
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
HAVING value_count > 1

-- One sector, region and country per company.
-- uses: dim_company
SELECT company_id, coalesce(min(nullif(sector, '')), 'Unknown') AS sector,
       coalesce(min(nullif(region, '')), 'Unknown') AS region, coalesce(min(nullif(country, '')), 'Unknown') AS country,
       bool_or(is_other_assets) AS is_plug
FROM dim_company
GROUP BY company_id

-- The company rows whose id is known and has never been named as the plug.
FROM company_data
WHERE company_id IS NOT NULL
QUALIFY NOT bool_or(company_name IS NOT DISTINCT FROM 'Other Assets') OVER (PARTITION BY company_id)

-- The ids with several names.
SELECT company_id, count(*) AS distinct_name_count, list(company_name ORDER BY company_name) AS company_names
FROM (SELECT DISTINCT company_id, company_name FROM company_data WHERE company_name IS NOT NULL)
GROUP BY company_id
HAVING distinct_name_count > 1

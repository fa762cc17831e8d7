-- Both snapshots as one table.
SELECT 'fund_data' AS source_table, * FROM fund_data
UNION ALL BY NAME
SELECT 'company_data' AS source_table, * FROM company_data

-- Control totals per extract.
SELECT source_table, extracted_at, make_timestamp(epoch_us(extracted_at))::DATE AS extract_date, count(*) AS row_count,
       count(DISTINCT fund_name) AS fund_count, coalesce(sum(transaction_amount), 0) AS control_total
FROM (
    SELECT 'fund_extracts' AS source_table, * FROM fund_extracts
    UNION ALL BY NAME SELECT 'company_extracts' AS source_table, * FROM company_extracts
)
GROUP BY ALL

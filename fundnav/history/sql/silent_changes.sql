-- Each extract joined to the next.
WITH amounts AS (
    SELECT source_table, extracted_at,
           struct_pack(fund_name, company_id, transaction_type, transaction_date, transaction_index) AS grain,
           max(transaction_amount) AS amount
    FROM (
        SELECT 'fund_extracts' AS source_table, * FROM fund_extracts
        UNION ALL BY NAME SELECT 'company_extracts' AS source_table, * FROM company_extracts
    )
    GROUP BY ALL
), schedule AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY source_table ORDER BY extracted_at) AS next_extract
    FROM (SELECT DISTINCT source_table, extracted_at FROM amounts)
    QUALIFY next_extract IS NOT NULL
)
SELECT a.source_table, next_extract AS extracted_at, unnest(a.grain),
       if(b.extracted_at IS NULL, 'deleted', 'changed') AS change_type, a.amount AS old_amount, b.amount AS new_amount
FROM amounts a JOIN schedule USING (source_table, extracted_at)
LEFT JOIN amounts b
  ON b.source_table = a.source_table AND b.extracted_at = next_extract AND b.grain IS NOT DISTINCT FROM a.grain
WHERE b.extracted_at IS NULL OR b.amount IS DISTINCT FROM a.amount

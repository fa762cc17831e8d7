-- The counts over all deliveries at once.
SELECT source_table, source_system, date_trunc('month', day)::DATE AS month_start, count(*) AS deliveries,
       count(DISTINCT record_id) AS records, deliveries - records AS replays,
       count(DISTINCT record_id) FILTER (day - transaction_date > 92) AS late_records,
       count(DISTINCT record_id) FILTER (transaction_index > 1) AS restated_records,
       count(DISTINCT record_id) FILTER (NOT list_contains(expected, transaction_type)) AS unexpected_type_records
FROM (
    SELECT *, make_timestamp(epoch_us(extracted_at))::DATE AS day
    FROM (
        SELECT 'fund_deltas' AS source_table, ['Commitment', 'Call', 'Distribution', 'Valuation'] AS expected, *
        FROM fund_deltas
        UNION ALL BY NAME SELECT 'company_deltas' AS source_table, ['Valuation'] AS expected, * FROM company_deltas
    )
)
GROUP BY 1, 2, 3

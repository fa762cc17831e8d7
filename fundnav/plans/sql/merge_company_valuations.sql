-- The winner of each company grain over the snapshot and all deliveries at once.
WITH winners AS (
    SELECT fund_name, company_id, transaction_type, transaction_date, transaction_index, company_name,
           round(transaction_amount)::DECIMAL(18, 0) AS gross_holding_value, record_id,
           bool_or(record_id IS NULL) OVER grain AS in_snapshot
    FROM (FROM company_data UNION ALL BY NAME FROM company_deltas)
    WINDOW grain AS (PARTITION BY fund_name, company_id, transaction_type, transaction_date, transaction_index)
    QUALIFY 1 = row_number() OVER (
        grain ORDER BY extracted_at DESC NULLS LAST, record_id DESC, gross_holding_value DESC NULLS LAST,
                       company_name NULLS LAST
    )
)
SELECT * EXCLUDE (record_id, in_snapshot),
       transaction_index IS NOT DISTINCT FROM max(transaction_index) OVER figure AS is_latest_restatement,
       record_id, if(record_id IS NULL, 'kept', if(in_snapshot, 'updated', 'inserted')) AS merge_action
FROM winners
WINDOW figure AS (PARTITION BY fund_name, company_id, transaction_type, transaction_date)

-- The winner of each fund grain over the snapshot and all deliveries at once.
WITH winners AS (
    SELECT fund_name, transaction_type, transaction_date, transaction_index,
           round(transaction_amount, 2)::DECIMAL(18, 2) AS amount, record_id,
           bool_or(record_id IS NULL) OVER grain AS in_snapshot
    FROM (FROM fund_data UNION ALL BY NAME FROM fund_deltas)
    WINDOW grain AS (PARTITION BY fund_name, transaction_type, transaction_date, transaction_index)
    QUALIFY 1 = row_number() OVER (grain ORDER BY extracted_at DESC NULLS LAST, record_id DESC, amount DESC NULLS LAST)
)
SELECT fund_name, transaction_type, transaction_date, transaction_index, amount AS transaction_amount,
       transaction_index IS NOT DISTINCT FROM max(transaction_index) OVER figure AS is_latest_restatement,
       record_id, if(record_id IS NULL, 'kept', if(in_snapshot, 'updated', 'inserted')) AS merge_action
FROM winners
WINDOW figure AS (PARTITION BY fund_name, transaction_type, transaction_date)

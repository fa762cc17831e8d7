-- Every figure is looked up in every extract; each change of what is found there starts an interval.
-- uses: extract_figures
WITH grid AS (
    SELECT t.*, e.extracted_at, f.transaction_index, f.amount,
           if(f.extracted_at IS NULL, NULL, [f.transaction_index::TEXT, f.amount::TEXT]) AS state
    FROM (SELECT DISTINCT fund_name, transaction_type, transaction_date FROM fund_extracts) t
    JOIN (SELECT DISTINCT extracted_at FROM fund_extracts) e ON true
    LEFT JOIN extract_figures f ON f.extracted_at = e.extracted_at AND f.fund_name IS NOT DISTINCT FROM t.fund_name
     AND f.transaction_type IS NOT DISTINCT FROM t.transaction_type
     AND f.transaction_date IS NOT DISTINCT FROM t.transaction_date
), changes AS (
    FROM grid
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY fund_name, transaction_type, transaction_date ORDER BY extracted_at)
)
SELECT fund_name, transaction_type, transaction_date, extracted_at AS known_from,
       lead(extracted_at) OVER figure AS known_to, transaction_index, amount AS transaction_amount,
       CASE WHEN known_to IS NULL THEN NULL WHEN lead(state) OVER figure IS NULL THEN 'deleted'
            WHEN lead(transaction_index) OVER figure IS DISTINCT FROM transaction_index THEN 'restated'
            ELSE 'overwritten' END AS end_reason
FROM changes
WINDOW figure AS (PARTITION BY fund_name, transaction_type, transaction_date ORDER BY extracted_at)
QUALIFY state IS NOT NULL

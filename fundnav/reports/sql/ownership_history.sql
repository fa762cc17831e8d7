-- The ownership after each current commitment.
-- uses: current_transactions, undisputed_sizes
SELECT fund_name, transaction_date AS valid_from, lead(transaction_date) OVER fund AS valid_to, commitment_amount,
       (sum(commitment_amount) OVER fund)::DECIMAL(20, 2) AS cumulative_commitment_amount,
       cumulative_commitment_amount::DOUBLE / size AS ownership_pct
FROM current_transactions JOIN undisputed_sizes USING (fund_name)
WHERE commitment_amount IS NOT NULL AND transaction_date IS NOT NULL
WINDOW fund AS (PARTITION BY fund_name ORDER BY transaction_date)

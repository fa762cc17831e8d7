-- The first and the current amount of each restated figure.
-- uses: figure_versions
SELECT source_table, fund_name, company_id, transaction_type, transaction_date, len(amounts) AS version_count,
       amounts[1] AS first_amount, amounts[-1] AS current_amount,
       (current_amount::DECIMAL(19, 4) - first_amount)::DECIMAL(19, 4) AS change_amount,
       change_amount::DOUBLE / nullif(abs(first_amount), 0) AS change_ratio
FROM (SELECT * EXCLUDE (version, amount), list(amount ORDER BY version) AS amounts FROM figure_versions GROUP BY ALL)
WHERE version_count > 1

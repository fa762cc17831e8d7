-- Flows per strategy and quarter.
-- uses: current_transactions, fund_strategies
SELECT *, calls + distributions AS net_cashflow,
       sum(calls + distributions) OVER (
           PARTITION BY fund_strategy, split_part(calendar_quarter_label, '-', 1) ORDER BY calendar_quarter_label
       ) AS net_cashflow_ytd
FROM (
    SELECT fund_strategy, format('{}-Q{}', year(transaction_date), quarter(transaction_date)) AS calendar_quarter_label,
           count(DISTINCT fund_name) AS fund_count, coalesce(sum(commitment_amount), 0) AS commitments,
           coalesce(sum(call_amount), 0) AS calls, coalesce(sum(distribution_amount), 0) AS distributions
    FROM current_transactions JOIN fund_strategies USING (fund_name)
    WHERE transaction_date IS NOT NULL AND coalesce(commitment_amount, call_amount, distribution_amount) IS NOT NULL
    GROUP BY ALL
)

-- The capital accounts as of 2024-12-31.
-- uses: current_transactions, closing_navs
SELECT fund_name, coalesce(sum(commitment_amount), 0)::DECIMAL(20, 2) AS committed,
       coalesce(sum(call_amount), 0)::DECIMAL(20, 2) AS paid_in,
       coalesce(-sum(distribution_amount), 0)::DECIMAL(20, 2) AS distributed,
       (committed - paid_in)::DECIMAL(38, 2) AS unfunded, nav,
       if(paid_in > 0, (distributed + nav)::DOUBLE / paid_in, NULL) AS value_multiple
FROM current_transactions LEFT JOIN closing_navs USING (fund_name)
WHERE fund_name IS NOT NULL AND transaction_date <= '2024-12-31'
  AND coalesce(commitment_amount, call_amount, distribution_amount, reported_nav) IS NOT NULL
GROUP BY fund_name, nav

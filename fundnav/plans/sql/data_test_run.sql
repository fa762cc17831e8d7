-- The whole suite.
-- uses: check_staging, check_dimensions, check_transaction_facts, check_nav_facts
FROM check_staging UNION ALL FROM check_dimensions UNION ALL FROM check_transaction_facts UNION ALL FROM check_nav_facts

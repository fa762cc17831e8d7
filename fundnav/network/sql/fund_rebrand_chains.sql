-- All closing sets against all opening sets of the next quarter, and then the chains.
-- uses: real_company_rows
WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY fund_name, quarter) AS size
    FROM (
        SELECT DISTINCT fund_name, company_id, date_trunc('quarter', transaction_date) AS quarter FROM real_company_rows
        WHERE transaction_type = 'Valuation' AND fund_name IS NOT NULL
          AND transaction_date BETWEEN '1990-01-01' AND '2025-03-31'
    )
), predecessors AS (
    SELECT DISTINCT ON (b.fund_name) b.fund_name, a.fund_name AS predecessor_name, count(*) AS shared_companies
    FROM (FROM held QUALIFY quarter = max(quarter) OVER (PARTITION BY fund_name)) a
    JOIN (FROM held QUALIFY quarter = min(quarter) OVER (PARTITION BY fund_name)) b
      ON b.company_id = a.company_id AND b.quarter = a.quarter + INTERVAL 3 MONTH
    GROUP BY a.fund_name, b.fund_name, a.size, b.size
    HAVING 2 * count(*) >= a.size + b.size - count(*)
    ORDER BY shared_companies DESC, predecessor_name
), chains AS (
    SELECT fund_name, predecessor_name AS ancestor, 1 AS steps FROM predecessors
    UNION ALL
    SELECT c.fund_name, p.predecessor_name, steps + 1 FROM chains c JOIN predecessors p ON p.fund_name = c.ancestor
)
SELECT fund_name, predecessor_name, shared_companies, arg_max(ancestor, steps) AS original_name, max(steps) AS renames
FROM predecessors JOIN chains USING (fund_name)
GROUP BY ALL

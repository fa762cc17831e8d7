-- The fund names that only company rows carry.
WITH orphans AS (
    SELECT fund_name, count(*) AS row_count, count(DISTINCT company_id) AS company_count,
           min(transaction_date) AS first_transaction_date, max(transaction_date) AS latest_transaction_date
    FROM company_data ANTI JOIN fund_data USING (fund_name)
    GROUP BY fund_name
)
SELECT *, (
    SELECT min(f.fund_name) FROM fund_data f
    WHERE translate(trim(f.fund_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(o.fund_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
) AS likely_fund_name
FROM orphans o

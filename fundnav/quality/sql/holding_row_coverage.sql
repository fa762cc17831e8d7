-- The outcome of every company row, counted per fund.
-- uses: fct_company_valuations, fct_fund_nav
WITH covered AS (
    SELECT *, EXISTS (FROM fund_data f WHERE f.fund_name = v.fund_name) AS method_1,
           EXISTS (FROM fct_fund_nav n WHERE n.fund_name = v.fund_name AND n.report_date = v.transaction_date) AS method_2
    FROM fct_company_valuations v
)
SELECT fund_name,
       CASE WHEN transaction_type IS DISTINCT FROM 'Valuation' THEN 'not_a_valuation'
            WHEN fund_name IS NULL OR transaction_date IS NULL THEN 'missing_key'
            WHEN NOT is_latest_restatement THEN 'superseded'
            WHEN method_1 THEN if(method_2, 'both_methods', 'method_1_only')
            ELSE if(method_2, 'method_2_only', 'neither_method') END AS outcome,
       count(*) AS row_count
FROM covered
GROUP BY ALL

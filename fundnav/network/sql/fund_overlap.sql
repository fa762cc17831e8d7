-- The portfolios joined on their companies.
-- uses: portfolios
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY fund_name) AS size FROM portfolios)
SELECT a.fund_name AS fund_a, b.fund_name AS fund_b, count(*) AS shared_companies, a.size AS companies_a,
       b.size AS companies_b, count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.company_id = b.company_id AND a.fund_name < b.fund_name
GROUP BY a.fund_name, b.fund_name, a.size, b.size

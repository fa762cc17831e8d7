-- The companies on the reports before and after a report, but not on it.
-- uses: current_holdings
WITH held AS (
    FROM current_holdings WHERE company_id IS NOT NULL
), reports AS (
    SELECT *, lag(report_date) OVER fund AS previous_date, lead(report_date) OVER fund AS next_date
    FROM (SELECT DISTINCT fund_name, report_date FROM held)
    WINDOW fund AS (PARTITION BY fund_name ORDER BY report_date)
)
FROM (
    SELECT r.fund_name, p.company_id, r.report_date, previous_date, next_date,
           p.company_valuation AS previous_valuation, n.company_valuation AS next_valuation
    FROM reports r
    JOIN held p ON p.fund_name = r.fund_name AND p.report_date = previous_date
    JOIN held n ON n.fund_name = r.fund_name AND n.report_date = next_date AND n.company_id = p.company_id
) ANTI JOIN held USING (fund_name, company_id, report_date)

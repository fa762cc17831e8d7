-- Each report joined to the one before.
-- uses: current_holdings
WITH held AS (
    FROM current_holdings WHERE company_id IS NOT NULL AND company_valuation IS NOT NULL
), periods AS (
    SELECT *, lag(report_date) OVER (PARTITION BY fund_name ORDER BY report_date) AS previous_date
    FROM (SELECT DISTINCT fund_name, report_date FROM held)
    QUALIFY previous_date IS NOT NULL
), opening AS (
    SELECT p.*, company_id, company_valuation AS opening_value
    FROM periods p JOIN held h ON h.fund_name = p.fund_name AND h.report_date = p.previous_date
), closing AS (
    SELECT periods.*, company_id, company_valuation AS closing_value FROM periods JOIN held USING (fund_name, report_date)
)
SELECT fund_name, company_id, report_date, previous_date, opening_value, closing_value,
       (coalesce(closing_value, 0) - coalesce(opening_value, 0))::DECIMAL(19, 0) AS value_change,
       if(opening_value IS NULL, 'new', if(closing_value IS NULL, 'dropped', 'held')) AS movement
FROM opening FULL JOIN closing USING (fund_name, company_id, report_date, previous_date)

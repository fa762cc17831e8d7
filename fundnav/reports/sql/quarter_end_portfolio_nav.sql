-- The month-end series at quarter ends, per strategy.
-- uses: month_end_fund_nav, fund_strategies
SELECT month_end_date AS quarter_end_date, fund_strategy, count(*) AS fund_count, sum(m.nav) AS nav,
       count(*) FILTER (valuation_date < date_trunc('quarter', month_end_date)) AS stale_fund_count,
       coalesce(sum(m.nav) FILTER (valuation_date < date_trunc('quarter', month_end_date)), 0) AS stale_nav
FROM month_end_fund_nav m JOIN fund_strategies USING (fund_name)
WHERE month(month_end_date) IN (3, 6, 9, 12)
GROUP BY ALL

-- The breaks, grouped by the date on which their fund next agrees.
-- uses: reconcile_nav
WITH breaks AS (
    SELECT *, (
        SELECT min(a.report_date) FROM reconcile_nav a
        WHERE a.fund_name = b.fund_name AND a.report_date > b.report_date AND a.status = 'agrees'
    ) AS resolved_date
    FROM reconcile_nav b
    WHERE abs(residual) > 0.005
)
SELECT fund_name, min(report_date) AS start_date, max(report_date) AS end_date, count(*) AS break_count,
       first(report_date ORDER BY abs(residual) DESC, report_date) AS peak_date,
       first(residual ORDER BY abs(residual) DESC, report_date) AS peak_residual, resolved_date
FROM breaks
GROUP BY fund_name, resolved_date

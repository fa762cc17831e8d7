-- Each residual beside the one before.
-- uses: reconcile_nav
WITH steps AS (
    SELECT fund_name, report_date, residual, lag(report_date) OVER fund AS previous_date,
           lag(residual) OVER fund AS previous_residual, residual - previous_residual AS residual_change,
           (abs(residual) > abs(previous_residual) + 0.005) IS TRUE AS is_widening
    FROM reconcile_nav
    WHERE residual IS NOT NULL
    WINDOW fund AS (PARTITION BY fund_name ORDER BY report_date)
), runs AS (
    SELECT *, count(*) FILTER (NOT is_widening) OVER (PARTITION BY fund_name ORDER BY report_date) AS run FROM steps
)
SELECT * EXCLUDE run, count(*) FILTER (is_widening) OVER (PARTITION BY fund_name, run ORDER BY report_date) AS widening_streak
FROM runs

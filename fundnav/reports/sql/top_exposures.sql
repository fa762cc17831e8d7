-- The ten largest exposures at each quarter end.
-- uses: company_exposure
SELECT report_date, (row_number() OVER largest)::INT AS exposure_rank, company_id, company_name, fund_count, exposure,
       exposure::DOUBLE / sum(exposure) OVER (PARTITION BY report_date) AS share,
       (sum(exposure) OVER largest)::DOUBLE / sum(exposure) OVER (PARTITION BY report_date) AS cumulative_share
FROM company_exposure
WHERE exposure > 0 AND quarter(report_date + 1) <> quarter(report_date)
WINDOW largest AS (PARTITION BY report_date ORDER BY exposure DESC, company_id)
QUALIFY exposure_rank <= 10

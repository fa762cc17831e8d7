-- The last extract's NAV against the snapshot's.
-- uses: extract_nav, fct_fund_nav
WITH reported AS (FROM extract_nav WHERE extracted_at = (SELECT max(extracted_at) FROM fund_extracts))
SELECT fund_name, report_date, r.nav AS reported_nav, c.nav AS current_nav, (c.nav - r.nav)::DECIMAL(38, 2) AS difference,
       if(c.nav IS NULL, 'withdrawn', if(r.nav IS NULL, 'added', 'revised')) AS status
FROM reported r FULL JOIN fct_fund_nav c USING (fund_name, report_date)
WHERE r.nav IS DISTINCT FROM c.nav AND fund_name IN (SELECT fund_name FROM reported)
  AND report_date <= (SELECT make_timestamp(epoch_us(max(extracted_at)))::DATE FROM fund_extracts)

-- Method 2 NAV at quarter ends, counted once at each of five levels.
-- uses: fct_company_nav_implied, company_profiles
WITH levelled AS (
    SELECT *, unnest(['total', 'sector', 'region', 'region_country', 'sector_region']) AS level
    FROM fct_company_nav_implied JOIN company_profiles USING (company_id)
    WHERE NOT is_plug AND investor_company_nav IS NOT NULL AND quarter(report_date + 1) <> quarter(report_date)
), totals AS (
    SELECT report_date, level, if(contains(level, 'sector'), sector, NULL) AS sector,
           if(contains(level, 'region'), region, NULL) AS region, if(contains(level, 'country'), country, NULL) AS country,
           sum(investor_company_nav) AS exposure, count(DISTINCT company_id) AS company_count
    FROM levelled
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, exposure::DOUBLE / nullif(sum(exposure) OVER (PARTITION BY report_date, level), 0) AS share FROM totals

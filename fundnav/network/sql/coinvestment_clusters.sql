-- Everything that each fund can reach.
-- uses: portfolios
WITH RECURSIVE links AS (
    SELECT DISTINCT a.fund_name AS here, b.fund_name AS there FROM portfolios a JOIN portfolios b USING (company_id)
), reach AS (
    SELECT here AS origin, here AS fund_name FROM links GROUP BY here HAVING here = min(there)
    UNION SELECT origin, there FROM reach JOIN links ON here = fund_name WHERE origin < there
), members AS (
    SELECT fund_name, min(origin) AS cluster_name FROM reach GROUP BY fund_name
)
FROM members JOIN (
    SELECT cluster_name, count(DISTINCT fund_name) AS cluster_funds, count(DISTINCT company_id) AS cluster_companies
    FROM members JOIN portfolios USING (fund_name) GROUP BY cluster_name
) USING (cluster_name)

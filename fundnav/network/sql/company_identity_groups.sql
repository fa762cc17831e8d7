-- Everything that each id can reach.
-- uses: real_company_rows
WITH RECURSIVE names AS (
    SELECT DISTINCT company_id, nullif(translate(
        regexp_replace(trim(company_name, ' '), ' +', ' ', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS name
    FROM real_company_rows
), reach AS (
    SELECT company_id AS origin, company_id FROM names
    UNION SELECT origin, b.company_id FROM reach JOIN names a USING (company_id) JOIN names b USING (name)
)
SELECT company_id, min(origin) AS canonical_company_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY company_id

-- The figures with fractional or skipped indexes.
-- uses: figure_versions
SELECT source_table, fund_name, company_id, transaction_type, transaction_date, list_max(versions) AS highest_index,
       len([v FOR v IN versions IF v <> floor(v)]) AS fractional_versions,
       len([n FOR n IN generate_series(1, floor(list_max(versions))::BIGINT) IF NOT list_contains(versions, n)])
           AS missing_versions
FROM (SELECT * EXCLUDE (version, amount), list(version) AS versions FROM figure_versions GROUP BY ALL)
WHERE fractional_versions + missing_versions > 0

-- The age of each sender's last extract and its longest gap, as of 2026-06-30.
WITH extracts AS (
    SELECT 'fund_deltas' AS source_table, source_system, extracted_at FROM fund_deltas
    UNION SELECT 'company_deltas', source_system, extracted_at FROM company_deltas
    UNION SELECT 'fund_extracts', '*', extracted_at FROM fund_extracts
    UNION SELECT 'company_extracts', '*', extracted_at FROM company_extracts
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY source_table, source_system ORDER BY extracted_at) AS gap
    FROM (SELECT *, make_timestamp(epoch_us(extracted_at))::DATE AS day FROM extracts)
)
SELECT source_table, source_system, count(*) AS extract_count, max(extracted_at) AS last_extracted_at,
       (DATE '2026-06-30' - max(day))::INT AS age_days, max(gap)::INT AS longest_gap_days,
       age_days > 92 AS is_stale, (longest_gap_days > 92) IS TRUE AS missed_extract
FROM gaps
GROUP BY source_table, source_system

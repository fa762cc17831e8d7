-- The comparison per label, with totals for 2024-12-31.
-- uses: report_method_comparison
SELECT comparison, count(*) AS row_count, count(DISTINCT fund_name) AS fund_count,
       count(DISTINCT (fund_name, report_date)) AS fund_date_count,
       sum(method_1_nav) FILTER (report_date = '2024-12-31') AS method_1_total,
       sum(method_2_nav) FILTER (report_date = '2024-12-31') AS method_2_total,
       max(abs(difference)) AS max_abs_difference
FROM report_method_comparison
GROUP BY comparison

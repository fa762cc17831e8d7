-- The NAV of the last extract before each of four dates.
-- uses: extract_nav
SELECT as_of_date, fund_name, report_date, extracted_at, valuation_date, nav
FROM extract_nav JOIN (
    SELECT as_of_date, max(extracted_at) AS extracted_at
    FROM unnest(['2023-03-31', '2023-12-31', '2024-03-31', '2024-09-30']::DATE[]) AS t(as_of_date)
    JOIN fund_extracts ON make_timestamp(epoch_us(extracted_at))::DATE <= as_of_date
    GROUP BY as_of_date
) USING (extracted_at)

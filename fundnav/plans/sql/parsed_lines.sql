-- Each delivered line, typed. Both tables end in the same seven columns, so these are counted from the end.
-- uses: delivered_lines
WITH split AS (
    SELECT *, source_table = 'fund_data' AS is_fund,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
           [nullif(replace(regexp_replace(field, '(?s)^"(.*)"$', '\1'), '""', '"'), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM delivered_lines
    WHERE source_table IN ('fund_data', 'company_data')
), typed AS (
    SELECT *, [if(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?'), field, NULL) FOR field IN f] AS numbers,
           f[1] AS fund_name, try_cast(numbers[2] AS DECIMAL(18, 2)) AS fund_size,
           try_cast(regexp_extract(numbers[2], '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT) AS company_id, f[3] AS company_name,
           f[-7] AS transaction_type, try_cast(numbers[-6] AS DECIMAL(10, 6)) AS transaction_index,
           if(regexp_full_match(f[-5], '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND NOT contains(f[-5], '0000'),
              try_strptime(f[-5], ['%Y-%m-%d', '%d/%m/%Y'])::DATE, NULL) AS transaction_date,
           try_cast(numbers[-4] AS DECIMAL(18, 4)) AS transaction_amount, f[-3] AS sector, f[-2] AS country, f[-1] AS region
    FROM split
)
SELECT *, file_id IN (SELECT min(file_id) FROM landing_files GROUP BY file_name) AS is_first_delivery,
       CASE WHEN NOT is_well_quoted OR len(f) <> if(is_fund, 9, 10) THEN NULL
            WHEN is_fund AND f[2] IS NOT NULL AND fund_size IS NULL THEN 'fund_size'
            WHEN NOT is_fund AND f[2] IS NOT NULL AND company_id IS NULL THEN 'company_id'
            WHEN f[-6] IS NOT NULL AND transaction_index IS NULL THEN 'transaction_index'
            WHEN f[-5] IS NOT NULL AND transaction_date IS NULL THEN 'transaction_date'
            WHEN f[-4] IS NOT NULL AND transaction_amount IS NULL THEN 'transaction_amount' END AS column_name,
       CASE WHEN NOT is_well_quoted THEN 'bad_quoting'
            WHEN len(f) <> if(is_fund, 9, 10) THEN 'field_count'
            WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
FROM typed

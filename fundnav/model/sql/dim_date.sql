-- Every day of the years that the transactions span.
WITH years AS (
    SELECT year(min(transaction_date)) AS first_year, year(max(transaction_date)) AS last_year
    FROM (FROM fund_data UNION ALL BY NAME FROM company_data)
), days AS (
    SELECT unnest(generate_series(make_date(first_year, 1, 1), make_date(last_year, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date,
       year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
       month(d)::INT AS calendar_month, day(d)::INT AS day_of_month,
       strftime(d, '%b') AS month_name, strftime(d, '%a') AS day_name,
       strftime(d, '%Y-%m') AS calendar_month_label, format('{}-Q{}', year(d), quarter(d)) AS calendar_quarter_label,
       make_date(year(d), month(d), 1) AS month_start_date, last_day(d) AS month_end_date,
       make_date(year(d), 3 * quarter(d) - 2, 1) AS quarter_start_date,
       last_day(make_date(year(d), 3 * quarter(d), 1)) AS quarter_end_date,
       make_date(year(d), 1, 1) AS year_start_date, make_date(year(d), 12, 31) AS year_end_date,
       d = month_end_date AS is_month_end, d = quarter_end_date AS is_quarter_end, d = year_end_date AS is_year_end,
       isodow(d) >= 6 AS is_weekend
FROM days

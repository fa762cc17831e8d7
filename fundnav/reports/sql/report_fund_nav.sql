-- Fund NAV from the raw amounts. A missing date comes last.
WITH events AS (
    SELECT fund_name, transaction_type, coalesce(transaction_date, 'infinity'::DATE) AS day,
           first(transaction_amount ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST) AS amount
    FROM fund_data
    WHERE transaction_type IN ('Valuation', 'Call', 'Distribution')
    GROUP BY ALL
), anchored AS (
    SELECT d.fund_name, d.day, max(v.day) AS valued_on, arg_max(v.amount, v.day) AS valuation
    FROM events d JOIN events v ON v.fund_name IS NOT DISTINCT FROM d.fund_name AND v.day <= d.day
    WHERE v.transaction_type = 'Valuation' AND v.amount IS NOT NULL
    GROUP BY ALL
)
SELECT fund_name, nullif(day, 'infinity'::DATE) AS report_date, (valuation + (
    SELECT coalesce(sum(amount), 0) FROM events f
    WHERE f.fund_name IS NOT DISTINCT FROM a.fund_name AND f.transaction_type <> 'Valuation'
      AND f.day BETWEEN a.valued_on AND a.day
))::DECIMAL(24, 4) AS nav
FROM anchored a

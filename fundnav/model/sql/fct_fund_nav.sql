-- Each activity date looks up its valuation, and then the cashflows since. A missing date comes last.
-- uses: current_transactions
WITH events AS (
    SELECT *, coalesce(transaction_date, 'infinity'::DATE) AS day
    FROM current_transactions WHERE transaction_type IN ('Valuation', 'Call', 'Distribution')
), anchored AS (
    SELECT d.fund_key, d.fund_name, d.day, d.transaction_date AS report_date, d.transaction_date_key AS report_date_key,
           max(v.day) AS valued_on, arg_max(v.reported_nav, v.day) AS valuation_amount
    FROM events d JOIN events v ON v.fund_key = d.fund_key AND v.day <= d.day AND v.reported_nav IS NOT NULL
    GROUP BY ALL
), with_flows AS (
    SELECT *, (
        SELECT coalesce(sum(f.transaction_amount), 0) FROM events f
        WHERE f.fund_key = a.fund_key AND f.transaction_type <> 'Valuation' AND f.day BETWEEN a.valued_on AND a.day
    ) AS flows
    FROM anchored a
)
SELECT md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN [fund_name, report_date::TEXT]], ''))
           AS fund_nav_key,
       fund_key, fund_name, report_date_key, report_date, nullif(valued_on, 'infinity'::DATE) AS valuation_date,
       valuation_amount, flows::DECIMAL(20, 2) AS cashflows_since_valuation,
       (valuation_amount + flows)::DECIMAL(20, 2) AS nav
FROM with_flows

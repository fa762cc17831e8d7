-- Every fund row, the current version flagged.
-- uses: stg_fund_data
SELECT md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN
           [fund_name, transaction_type, transaction_date::TEXT, transaction_index::TEXT]], '')) AS fund_transaction_key,
       md5(coalesce(strlen(fund_name) || ':' || fund_name, '-')) AS fund_key,
       fund_name, transaction_date_key, transaction_date, transaction_type, transaction_index,
       1 = row_number() OVER figure AS is_latest_restatement,
       transaction_amount,
       if(transaction_type = 'Commitment', transaction_amount, NULL) AS commitment_amount,
       if(transaction_type = 'Call', transaction_amount, NULL) AS call_amount,
       if(transaction_type = 'Distribution', transaction_amount, NULL) AS distribution_amount,
       if(transaction_type = 'Valuation', transaction_amount, NULL) AS reported_nav
FROM stg_fund_data
WINDOW figure AS (
    PARTITION BY fund_name, transaction_type, transaction_date
    ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST
)

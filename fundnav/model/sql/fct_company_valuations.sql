-- Every company row, the current version flagged.
-- uses: stg_company_data
SELECT md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN
           [fund_name, company_id::TEXT, transaction_type, transaction_date::TEXT, transaction_index::TEXT]], ''))
           AS company_transaction_key,
       md5(coalesce(strlen(fund_name) || ':' || fund_name, '-')) AS fund_key,
       md5(coalesce(strlen(company_id::TEXT) || ':' || company_id, '-')) AS company_key,
       fund_name, company_id, company_name, transaction_date_key, transaction_date, transaction_type, transaction_index,
       1 = row_number() OVER figure AS is_latest_restatement,
       transaction_amount AS gross_holding_value,
       if(transaction_type = 'Valuation', transaction_amount, NULL) AS reported_value
FROM stg_company_data
WINDOW figure AS (
    PARTITION BY fund_name, company_id, transaction_type, transaction_date
    ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST, company_name NULLS LAST
)

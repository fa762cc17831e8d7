-- One strategy per fund.
SELECT fund_name, coalesce(min(sector), 'Unknown') AS fund_strategy FROM fund_data GROUP BY fund_name

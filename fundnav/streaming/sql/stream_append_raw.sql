-- One copy of each company delivery.
SELECT DISTINCT record_id, batch_id, extracted_at, make_timestamp(epoch_us(extracted_at))::DATE AS extract_date,
       * EXCLUDE (record_id, batch_id, extracted_at)
FROM company_deltas

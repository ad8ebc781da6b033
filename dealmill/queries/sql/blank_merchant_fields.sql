SELECT line_no, nullif(id, 0) AS id,
       coalesce(COLUMNS('^(name|address|locality|region|postal_code|country|country_code)$'), ''),
       coalesce(nullif(COLUMNS(['latitude', 'longitude']), 0)::VARCHAR, ''),
       coalesce(COLUMNS(['phone_number', 'url']), '')
FROM merchant_records

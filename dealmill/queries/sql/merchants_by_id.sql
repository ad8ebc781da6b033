SELECT id, name, address, postal_code, country, phone_number, region, longitude, latitude, url
FROM merchant_records WHERE id <> 0
QUALIFY line_no = max(line_no) OVER (PARTITION BY id)

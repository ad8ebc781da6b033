SELECT deals.*, merchants.id IS NOT NULL AS merchant_found, name AS merchant_name,
       address AS merchant_address, postal_code AS merchant_postal_code, region AS merchant_region,
       country AS merchant_country, phone_number AS merchant_phone_number,
       latitude AS merchant_latitude, longitude AS merchant_longitude
FROM union_category_datasets AS deals
LEFT JOIN merchants_by_id AS merchants ON merchants.id = merchant_id

SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY number_sold DESC, provider_name)::INT AS position,
       provider_name, category, merchant_address, merchant_country, merchant_latitude,
       merchant_longitude, merchant_locality, merchant_name, merchant_phone_number, merchant_region,
       number_sold
FROM (
    SELECT * FROM current_deals JOIN categories ON slug = category
    WHERE label IS NOT NULL AND provider_name <> ''
    QUALIFY row_number() OVER (PARTITION BY label, provider_name ORDER BY number_sold DESC, id) = 1
)

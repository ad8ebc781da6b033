SELECT response_id, entry_no,
       TRY_CAST(deal ->> 'id' AS BIGINT) AS id,
       deal ->> 'category_slug' AS category,
       deal ->> 'category_slug' AS sub_category,
       deal ->> 'short_title' AS title,
       deal ->> 'description' AS description,
       deal ->> 'fine_print' AS fine_print,
       TRY_CAST(deal ->> 'number_sold' AS BIGINT) AS number_sold,
       deal ->> 'untracked_url' AS url,
       TRY_CAST(deal ->> 'price' AS DOUBLE) AS price,
       TRY_CAST(deal ->> 'discount_percentage' AS DOUBLE) AS discount_percentage,
       deal ->> 'provider_name' AS provider_name,
       TRY_CAST(deal ->> 'online' AS BOOLEAN) AS online,
       deal ->> 'expires_at' AS expires_at,
       deal ->> 'created_at' AS created_at,
       deal ->> 'updated_at' AS updated_at,
       TRY_CAST(merchant ->> 'id' AS BIGINT) AS merchant_id,
       coalesce(merchant ->> 'name', '') AS merchant_name,
       coalesce(merchant ->> 'address', '') AS merchant_address,
       coalesce(merchant ->> 'locality', '') AS merchant_locality,
       coalesce(merchant ->> 'region', '') AS merchant_region,
       coalesce(merchant ->> 'postal_code', '') AS merchant_postal_code,
       coalesce(merchant ->> 'country', '') AS merchant_country,
       coalesce(nullif(TRY_CAST(merchant ->> 'latitude' AS DOUBLE), 0)::VARCHAR, '') AS merchant_latitude,
       coalesce(nullif(TRY_CAST(merchant ->> 'longitude' AS DOUBLE), 0)::VARCHAR, '') AS merchant_longitude,
       coalesce(merchant ->> 'phone_number', '') AS merchant_phone_number
FROM page_entries

SELECT response_id, entry_no,
       nullif(TRY_CAST(merchant ->> 'id' AS BIGINT), 0) AS id,
       coalesce(merchant ->> 'name', '') AS name,
       coalesce(merchant ->> 'address', '') AS address,
       coalesce(merchant ->> 'locality', '') AS locality,
       coalesce(merchant ->> 'region', '') AS region,
       coalesce(merchant ->> 'postal_code', '') AS postal_code,
       coalesce(merchant ->> 'country', '') AS country,
       coalesce(merchant ->> 'country_code', '') AS country_code,
       coalesce(nullif(TRY_CAST(merchant ->> 'latitude' AS DOUBLE), 0)::VARCHAR, '') AS latitude,
       coalesce(nullif(TRY_CAST(merchant ->> 'longitude' AS DOUBLE), 0)::VARCHAR, '') AS longitude,
       coalesce(merchant ->> 'phone_number', '') AS phone_number,
       coalesce(merchant ->> 'url', '') AS url
FROM page_entries
WHERE json_type(merchant) = 'OBJECT'

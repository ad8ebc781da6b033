WITH readable AS (
    SELECT *,
           try_strptime(
               regexp_extract(COLUMNS('^(expires|created|updated)_at$'),
                              '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
               '%Y-%m-%dT%H:%M:%SZ') AS "read_\1",
           list_filter(
               [TRY_CAST(COLUMNS('^(price|discount_percentage|merchant_l.*itude)$') AS DOUBLE)],
               lambda number: isfinite(number) AND number <> 0)[1] AS "read_\1"
    FROM wide_deals
)
SELECT COLUMNS(lambda name: name NOT LIKE 'read_%')
FROM (
    SELECT * REPLACE (
        coalesce(nullif(category, ''), 'invalid category') AS category,
        coalesce(number_sold, 0) AS number_sold,
        coalesce(read_price, 0) AS price,
        coalesce(read_discount_percentage, 0) AS discount_percentage,
        coalesce(read_expires, TIMESTAMP '2040-12-31') AS expires_at,
        coalesce(read_created, TIMESTAMP '2015-12-31') AS created_at,
        coalesce(read_updated, TIMESTAMP '2016-01-15') AS updated_at,
        coalesce(nullif(merchant_id, 0), 9999999999999) AS merchant_id,
        coalesce(nullif(merchant_postal_code, ''), '00000') AS merchant_postal_code,
        coalesce(read_merchant_latitude, 0) AS merchant_latitude,
        coalesce(read_merchant_longitude, 0) AS merchant_longitude)
    FROM readable
)

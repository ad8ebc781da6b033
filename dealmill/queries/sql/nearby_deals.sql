WITH pairs AS (
    SELECT user_id, id AS deal_id, merchant_id, title,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(merchant_latitude - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(merchant_latitude))
                 * pow(sin(radians(merchant_longitude - longitude) / 2), 2)))) AS distance_km
    FROM attach_user_location
    JOIN current_deals ON merchant_latitude BETWEEN latitude - 1 AND latitude + 1
    WHERE active AND NOT online AND abs(merchant_latitude) <= 90 AND abs(merchant_longitude) <= 180
      AND (merchant_latitude <> 0 OR merchant_longitude <> 0)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY distance_km, deal_id)::INT AS position,
       deal_id, merchant_id, title, distance_km
FROM pairs WHERE distance_km <= 25
QUALIFY position <= 3

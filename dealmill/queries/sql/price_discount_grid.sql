SELECT *, row_number() OVER (
    PARTITION BY price, discount_percentage
    ORDER BY number_sold DESC, sub_category, category, merchant_id,
             updated_at, created_at, expires_at, online) AS position
FROM keyed_offers

SELECT *, row_number() OVER (
    PARTITION BY price
    ORDER BY discount_percentage DESC, number_sold, sub_category, category, merchant_id,
             updated_at, created_at, expires_at, online) AS position
FROM keyed_offers

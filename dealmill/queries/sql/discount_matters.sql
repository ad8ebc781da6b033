SELECT *, row_number() OVER (
    PARTITION BY discount_percentage
    ORDER BY price, number_sold, sub_category, category, merchant_id,
             updated_at, created_at, expires_at, online) AS position
FROM keyed_offers

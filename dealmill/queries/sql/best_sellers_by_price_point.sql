SELECT *, row_number() OVER (
    PARTITION BY sub_category, price, discount_percentage
    ORDER BY number_sold DESC, category, merchant_id,
             updated_at, created_at, expires_at, online) AS position
FROM keyed_offers
WHERE price BETWEEN 10 AND 100

SELECT *,
       row_number() OVER (
           PARTITION BY sub_category
           ORDER BY price DESC, discount_percentage DESC, number_sold, category, merchant_id,
                    updated_at, created_at, expires_at, online) AS position,
       row_number() OVER (
           PARTITION BY sub_category
           ORDER BY price, discount_percentage DESC, number_sold, category, merchant_id,
                    updated_at, created_at, expires_at, online) AS cheapest_rank
FROM keyed_offers

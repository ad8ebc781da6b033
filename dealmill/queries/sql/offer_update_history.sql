SELECT *, row_number() OVER (
    PARTITION BY category, price, discount_percentage, number_sold, merchant_id
    ORDER BY updated_at DESC, created_at, expires_at, online) AS position
FROM (
    SELECT * EXCLUDE (dataset) FROM union_category_datasets
    QUALIFY row_number() OVER (
        PARTITION BY category, price, discount_percentage, number_sold, merchant_id,
                     updated_at, created_at, expires_at, online
        ORDER BY id DESC, sub_category, title, description, fine_print, url, provider_name) = 1
)

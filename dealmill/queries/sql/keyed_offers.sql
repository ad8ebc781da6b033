-- One offer per combination of the ten columns that most offer tables have as their key.
SELECT * EXCLUDE (dataset) FROM union_category_datasets
QUALIFY row_number() OVER (
    PARTITION BY sub_category, price, discount_percentage, number_sold, category, merchant_id,
                 updated_at, created_at, expires_at, online
    ORDER BY id DESC, title, description, fine_print, url, provider_name) = 1

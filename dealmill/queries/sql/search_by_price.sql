SELECT label,
       row_number() OVER (
           PARTITION BY label ORDER BY price, discount_percentage DESC, id)::INT AS position,
       id, title, label AS category_label, price_text, discount_text, description, fine_print
FROM current_deals
JOIN categories ON slug = category
JOIN format_price_discount USING (id)
WHERE label IS NOT NULL AND price <= 100
QUALIFY position <= 10

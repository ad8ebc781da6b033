SELECT searched.label,
       row_number() OVER (
           PARTITION BY searched.label ORDER BY discount_percentage DESC, price, id)::INT AS position,
       id, title, shown.label AS category_label, price_text, discount_text, description, fine_print
FROM current_deals
JOIN categories AS searched ON slug = sub_category
JOIN label_categories AS shown USING (id)
JOIN format_price_discount USING (id)
WHERE searched.label IS NOT NULL AND discount_percentage >= 0.7
QUALIFY position <= 10

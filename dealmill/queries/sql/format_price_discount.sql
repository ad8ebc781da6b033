SELECT id, printf('$%.2f', price) AS price_text,
       printf('%.2f%%', discount_percentage * 100) AS discount_text
FROM current_deals

SELECT full_name, category, id AS deal_id, title, price, discount_percentage, ingested_at AS alerted_at
FROM users_of_category JOIN conform_deals USING (category)
WHERE ingested_at > first_time AND discount_percentage >= 0.7 AND expires_at > ingested_at
QUALIFY row_number() OVER (PARTITION BY full_name, category ORDER BY ingested_at, message_id) = 1

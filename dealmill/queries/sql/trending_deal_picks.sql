SELECT position AS category_position, category, purchases,
       row_number() OVER (
           PARTITION BY category ORDER BY discount_percentage DESC, price, id)::INT AS deal_position,
       id, title, price, discount_percentage
FROM recommend_most_purchased JOIN current_deals USING (category),
     (SELECT max(event_time) AS latest FROM valid_events)
WHERE created_at <= latest AND expires_at > latest
QUALIFY deal_position <= 3

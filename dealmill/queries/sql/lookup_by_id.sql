WITH purchases AS (SELECT * FROM interactions WHERE action_type = 'purchase')
SELECT 'user' AS kind, purchases.user_id AS id, profiles.user_id IS NOT NULL AS found,
       full_name AS display_name
FROM purchases LEFT JOIN user_profiles AS profiles ON profiles.user_id = purchases.user_id
WHERE purchases.user_id IS NOT NULL
UNION
SELECT 'deal', deal_id, id IS NOT NULL, title
FROM purchases LEFT JOIN current_deals ON id = deal_id
WHERE deal_id IS NOT NULL

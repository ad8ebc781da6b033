SELECT event_id, user_id, deal_id, event_time, updated_at AS version_at, price, discount_percentage,
       CASE WHEN discount_percentage >= 0 AND discount_percentage < 1
            THEN price * discount_percentage / (1 - discount_percentage) END AS saving
FROM usable_interactions LEFT JOIN deal_versions ON id = deal_id AND updated_at <= event_time
WHERE action_type = 'purchase' AND deal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1

SELECT DISTINCT * FROM interactions
WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_time IS NOT NULL
  AND action_type IN ('view', 'favorite', 'purchase')

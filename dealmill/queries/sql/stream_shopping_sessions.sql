SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) FILTER (action_type = 'view') AS views,
       count(*) FILTER (action_type = 'favorite') AS favorites,
       count(*) FILTER (action_type = 'purchase') AS purchases,
       first(category ORDER BY event_time, event_id) AS entry_category,
       min(event_time) FILTER (action_type = 'purchase') AS first_purchase_at
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM (
        SELECT *, event_time - INTERVAL 30 MINUTE
                  > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS opens
        FROM usable_interactions
    )
)
GROUP BY user_id, visit

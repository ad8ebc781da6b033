SELECT user_id, category,
       (CASE WHEN bought IS NOT NULL THEN 1.0 WHEN liked IS NOT NULL THEN 0.5 ELSE 0.1 END)::DOUBLE
           AS score,
       coalesce(bought, liked, met) AS reached_at, last_seen
FROM (
    SELECT user_id, category, liked, min(event_time) AS met, max(event_time) AS last_seen,
           min(event_time) FILTER (action_type = 'purchase' AND event_time >= liked) AS bought
    FROM (
        SELECT *, min(event_time) FILTER (action_type = 'favorite')
                      OVER (PARTITION BY user_id, category) AS liked
        FROM usable_interactions
    )
    GROUP BY user_id, category, liked
)

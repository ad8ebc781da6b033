WITH bucketed AS (
    SELECT 'minute' AS grain, date_trunc('minute', event_time) AS bucket_start, * FROM usable_interactions
    UNION ALL
    SELECT 'hour', date_trunc('hour', event_time), * FROM usable_interactions
), scored AS (
    SELECT grain, bucket_start, category, user_id, count(*) AS events,
           min(event_time) FILTER (action_type = 'favorite') AS liked,
           max(event_time) FILTER (action_type = 'purchase') AS bought
    FROM bucketed GROUP BY ALL
)
SELECT grain, bucket_start, category,
       sum(CASE WHEN bought >= liked THEN 1.0 WHEN liked IS NOT NULL THEN 0.5 ELSE 0.1 END)::DOUBLE
           AS total_score,
       count(*) AS users, sum(events)::BIGINT AS interactions
FROM scored GROUP BY ALL
